"""Forest panel jobs: each reads the three panel tables from a data folder and runs one report.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the reports' defaults
(first year 1990, last year 2016, total entity ``'World'``). Jobs whose report is meant to
be handed over as a file also export it as CSV into a fresh run folder under the
session's shared folder, or under ``out_dir`` when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import panel as P
from tessera.operators.action_plan import forest_action_plan as action_plan
from tessera.operators.turning_points import turning_points
from tessera.session import run_folder
from tessera.sources.schemas import SCHEMAS, PANEL_TABLES
from tessera.sources.sinks import export_csv, write_partitioned
from tessera.sources.tables import load_tables, register_view

T0, T1 = 1990, 2016
BENCHMARK = "Norvane Union"


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined country-year panel over the folder's three panel tables."""
    t = load_tables(spark, data_dir, PANEL_TABLES)
    return P.panel_view(t["forest_area"], t["land_area"], t["regions"])


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or run_folder(spark, job)


def forestation_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      view_name: str = "forestation") -> DataFrame:
    """Build the panel, register it as a view and write it partitioned by year."""
    panel = register_view(load_panel(spark, data_dir), view_name)
    write_partitioned(panel, f"{_out(spark, 'forestation_panel', out_dir)}/forestation", ["year"])
    return panel.select(P.PANEL_COLUMNS)


def global_forest_situation(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1,
                            out_dir: str | None = None, export: bool = True) -> DataFrame:
    """Total forest in both years, its change, and the country nearest in size to it."""
    report = P.global_situation(load_panel(spark, data_dir), t0, t1)
    if export:
        export_csv(report, f"{_out(spark, 'global_forest_situation', out_dir)}/global_situation.csv")
    return report


def regional_forest_outlook(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1,
                            out_dir: str | None = None, export: bool = True) -> DataFrame:
    """Forest share per region in both years and the change in points; total row first."""
    report = P.regional_outlook(load_panel(spark, data_dir), t0, t1)
    if export:
        export_csv(report, f"{_out(spark, 'regional_forest_outlook', out_dir)}/regional_outlook.csv")
    return report


def country_forest_detail(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1,
                          benchmark: str = BENCHMARK, out_dir: str | None = None, export: bool = True) -> DataFrame:
    """The stacked country report, ordered by tag and then value descending."""
    report = P.country_detail(load_panel(spark, data_dir), t0, t1, benchmark=benchmark)
    if export:
        export_csv(report, f"{_out(spark, 'country_forest_detail', out_dir)}/country_detail.csv")
    return report


def entity_period_change(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1) -> DataFrame:
    return P.entity_period_change(load_panel(spark, data_dir), t0, t1)


def forest_region_extremes(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1) -> DataFrame:
    return P.group_extremes(P.regional_outlook(load_panel(spark, data_dir), t0, t1), t0, t1)


def declining_regions(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1) -> DataFrame:
    return P.declining_groups(P.regional_outlook(load_panel(spark, data_dir), t0, t1))


def loss_list_overlap(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1, k: int = 5) -> DataFrame:
    return P.loss_list_overlap(load_panel(spark, data_dir), t0, t1, k)


def loss_list_by_region(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1, k: int = 5) -> DataFrame:
    return P.loss_list_by_group(load_panel(spark, data_dir), t0, t1, k)


def modal_forest_band(spark: SparkSession, data_dir: str, t1: int = T1) -> DataFrame:
    return P.modal_band(load_panel(spark, data_dir), t1)


def income_group_share(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1) -> DataFrame:
    return P.income_group_share(load_panel(spark, data_dir), t0, t1)


def region_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.region_share_series(load_panel(spark, data_dir))


def band_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.band_counts_by_year(load_panel(spark, data_dir))


def band_transitions(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1) -> DataFrame:
    return P.band_transitions(load_panel(spark, data_dir), t0, t1)


def top_losses_by_region(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1, k: int = 5) -> DataFrame:
    return P.top_losses_by_group(load_panel(spark, data_dir), t0, t1, k)


def consecutive_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.consecutive_year_change(load_panel(spark, data_dir))


def panel_input_validation(spark: SparkSession, data_dir: str, first_year: int = T0, last_year: int = T1) -> DataFrame:
    t = load_tables(spark, data_dir, PANEL_TABLES)
    return P.panel_input_validation(t["forest_area"], t["land_area"], t["regions"], first_year, last_year)


def forest_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.forest_trend_slope(load_tables(spark, data_dir, ["forest_area"])["forest_area"])


def approx_region_share_quantiles(spark: SparkSession, data_dir: str, t1: int = T1) -> DataFrame:
    return P.share_quantiles(load_panel(spark, data_dir), t1)


def forest_cover_forecast(spark: SparkSession, data_dir: str, horizon: int = 10) -> DataFrame:
    """Linear-trend forecast of forest area for ``horizon`` years after the panel ends.

    Fitted on the joined panel's rows, so only entities with land area and a dimension
    row are forecast, the same entities the reports cover.
    """
    panel = load_panel(spark, data_dir).select("country_code", "year", "forest_area_sqkm")
    return P.forest_forecast(panel, horizon)


def region_income_share(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1) -> DataFrame:
    """Forest share per (region, income group) in both report years and its change."""
    return P.region_income_share(load_panel(spark, data_dir), t0, t1)


def gap_filled_panel(spark: SparkSession, data_dir: str, first_year: int = T0, last_year: int = T1) -> DataFrame:
    """One row per entity and year: repeated keys settled, gaps between known years filled."""
    t = load_tables(spark, data_dir, ["forest_area", "land_area"])
    return P.gap_filled_panel(t["forest_area"], t["land_area"], first_year, last_year)


def forest_turning_points(spark: SparkSession, data_dir: str, first_year: int = T0, last_year: int = T1) -> DataFrame:
    """The years in which each entity's forest trend changed, with the trend of every piece between them.

    Only reported areas count, one per year as in :func:`gap_filled_panel`.
    """
    forest, no_land = load_tables(spark, data_dir, ["forest_area"])["forest_area"], spark.createDataFrame([], SCHEMAS["land_area"])
    reported = P.gap_filled_panel(forest, no_land, first_year, last_year).where("forest_source = 'reported'")
    return turning_points(reported, "country_code", "year", "forest_area_sqkm")


def forest_action_plan(spark: SparkSession, data_dir: str, t0: int = T0, t1: int = T1) -> DataFrame:
    """Countries by forest loss, their part of all losses, and a similar country that gained forest."""
    regions = load_tables(spark, data_dir, ["regions"])["regions"]
    return action_plan(gap_filled_panel(spark, data_dir, t0, t1), regions, t0, t1)
