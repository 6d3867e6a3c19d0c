"""Panel analytics over country-by-year forest and land measurements.

The panel is a long table: one row per (entity, year) after joining forest area, land
area and the country dimension. Reports compare two years by pairing each entity's row
of the first year with its row of the last year through an inner self-join on the code,
so entities missing a year drop out and repeated (code, year) rows multiply, exactly as
the SQL formulation of the reports does. The total row (``'World'``) is a stored entity,
not a computed rollup.

Every operator takes and returns DataFrames; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.bands import BAND_LABELS, band_rank, share_band
from tessera.functions.numeric import percent, rounded_difference
from tessera.session import shared_dir

SQ_MI_TO_SQ_KM = 2.59
TOTAL_NAME = "World"

PANEL_COLUMNS = ["country_code", "country_name", "year", "forest_area_sqkm", "total_area_sq_mi",
                 "total_area_sqkm", "region", "income_group", "percent_forest"]


def panel_view(forest: DataFrame, land: DataFrame, regions: DataFrame, factor: float = SQ_MI_TO_SQ_KM) -> DataFrame:
    """Join forest and land area on (code, year), then the dimension on code.

    Adds ``total_area_sqkm = total_area_sq_mi * factor`` and
    ``percent_forest = round2(forest / total_area_sqkm * 100)``; NULL measures stay, and a
    zero land area gives a NULL share. Year filters placed on the result reach both scans.
    """
    f, l, r = forest.alias("f"), land.alias("l"), regions.alias("r")
    joined = (
        f.join(l, (F.col("f.country_code") == F.col("l.country_code")) & (F.col("f.year") == F.col("l.year")), "inner")
        .join(r, F.col("f.country_code") == F.col("r.country_code"), "inner")
    )
    total_sqkm = F.col("l.total_area_sq_mi") * F.lit(factor)
    return joined.select(
        F.col("f.country_code").alias("country_code"),
        F.col("f.country_name").alias("country_name"),
        F.col("f.year").alias("year"),
        F.col("f.forest_area_sqkm").alias("forest_area_sqkm"),
        F.col("l.total_area_sq_mi").alias("total_area_sq_mi"),
        total_sqkm.alias("total_area_sqkm"),
        F.col("r.region").alias("region"),
        F.col("r.income_group").alias("income_group"),
        percent(F.col("f.forest_area_sqkm"), total_sqkm).alias("percent_forest"),
    )


def period_pairs(panel: DataFrame, t0: int, t1: int) -> DataFrame:
    """Each entity's t0 row paired with its t1 row (inner self-join on code).

    Columns: country_code; name0, region0, income0 (labels from t0); f0, a0, s0 and f1, a1,
    s1 (forest, converted land area and share in each year); name1.
    """
    p0 = panel.where(F.col("year") == F.lit(t0)).select(
        "country_code",
        F.col("country_name").alias("name0"), F.col("region").alias("region0"),
        F.col("income_group").alias("income0"),
        F.col("forest_area_sqkm").alias("f0"), F.col("total_area_sqkm").alias("a0"),
        F.col("percent_forest").alias("s0"))
    p1 = panel.where(F.col("year") == F.lit(t1)).select(
        "country_code", F.col("country_name").alias("name1"),
        F.col("forest_area_sqkm").alias("f1"), F.col("total_area_sqkm").alias("a1"),
        F.col("percent_forest").alias("s1"))
    return p0.join(p1, "country_code", "inner")


def _named(pairs: DataFrame, total_name: str) -> DataFrame:
    """Pairs of named, non-total entities (a NULL name fails the comparison and drops)."""
    return pairs.where(F.col("name0").isNotNull() & (F.col("name0") != F.lit(total_name)))


def entity_period_change(panel: DataFrame, t0: int, t1: int) -> DataFrame:
    """Forest area of every entity in both years, with absolute and percent change."""
    pairs = period_pairs(panel, t0, t1)
    change = F.col("f1") - F.col("f0")
    return pairs.select(
        "country_code", F.col("name0").alias("country_name"), F.col("region0").alias("region"),
        F.col("f0").alias(f"forest_{t0}"), F.col("f1").alias(f"forest_{t1}"),
        change.alias("change"), percent(change, F.col("f0")).alias("percent_change"))


def total_change(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """The total row's forest in both years, its signed, percent and absolute change."""
    pairs = period_pairs(panel, t0, t1).where(F.col("name0") == F.lit(total_name))
    change = F.col("f1") - F.col("f0")
    return pairs.select(
        F.col("f0").alias(f"forest_area_{t0}"), F.col("f1").alias(f"forest_area_{t1}"),
        change.alias("forest_area_change"),
        percent(change, F.col("f0")).alias("percent_change"),
        F.abs(change).alias("target"))


def nearest_entity(candidates: DataFrame, targets: DataFrame, value_col: str = "total_area_sqkm",
                   key_col: str = "country_code", name_col: str = "country_name") -> DataFrame:
    """For each distinct ``target``, the candidate whose value is nearest, on either side.

    Ties go to the smaller key; a NULL target takes the smallest key of all. Targets and
    candidates are sorted together over many tasks, and each target looks at its neighbours on
    both sides. Where those lie in another partition, they come from a table with one row per
    partition. Returns ``(target, key, name, value)``, one row per target if there are candidates.
    """
    shared_dir(candidates.sparkSession)
    entity = F.struct(F.col(key_col).alias("key"), F.col(name_col).alias("name"), F.col(value_col).alias("value"))
    values = candidates.groupBy(F.col(value_col).cast("double").alias("at")).agg(F.min(entity).alias("entity"))
    wanted = targets.select(F.col("target").cast("double").alias("at"), F.lit(None).cast(values.schema["entity"].dataType).alias("entity"),
                            F.lit(True).alias("wanted")).distinct()
    placed = values.withColumn("wanted", F.lit(False)).unionByName(wanted).repartitionByRange("at") \
        .withColumn("part", F.spark_partition_id()).checkpoint()
    known = F.col("entity").isNotNull()
    ends = placed.where(known).groupBy("part").agg(F.min_by("entity", "at").alias("first"), F.max_by("entity", "at").alias("last"))
    parts = placed.select("part").distinct().join(ends, "part", "left")
    order = Window.partitionBy(F.lit(0)).orderBy("part")  # one row per partition
    parts = parts.select("part", F.last("last", True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                         F.first("first", True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    # Both windows grow from their start: one that shrinks towards its end is read anew for every row.
    rising, falling = (Window.partitionBy("part").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                       for at in (F.col("at").asc(), F.col("at").desc()))
    beside = placed.withColumns({"below": F.last("entity", True).over(rising), "above": F.last("entity", True).over(falling)})
    beside = beside.where("wanted and at is not null").join(parts, "part")

    def choice(side):
        return F.when(side.isNotNull(), F.struct(F.abs(side["value"] - F.col("at")).alias("apart"), side["key"].alias("key"),
                                                 side["name"].alias("name"), side["value"].alias("value")))

    best = F.least(choice(F.coalesce("below", "before")), choice(F.coalesce("above", "after")))
    found = beside.select(F.col("at").alias("target"), best.alias("best")).where("best is not null").select("target", "best.key", "best.name", "best.value")
    unknown = wanted.where("at is null").select(F.col("at").alias("target"), F.lit(1).alias("one")) \
        .join(candidates.agg(F.min(entity).alias("best"), F.lit(1).alias("one")), "one").where("best is not null")
    return found.unionByName(unknown.select("target", "best.key", "best.name", "best.value"))


def global_situation(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """Total-row change plus the entity whose land area is nearest to its magnitude."""
    totals = total_change(panel, t0, t1, total_name)
    candidates = panel.where(
        (F.col("year") == F.lit(t1)) & F.col("country_name").isNotNull()
        & (F.col("country_name") != F.lit(total_name)) & F.col("total_area_sqkm").isNotNull())
    matched = nearest_entity(candidates, totals.select("target")).withColumnRenamed("target", "matched")
    return totals.join(matched, totals["target"].eqNullSafe(F.col("matched"))).select(
        f"forest_area_{t0}", f"forest_area_{t1}", "forest_area_change", "percent_change",
        F.col("name").alias("closest_country"), F.col("value").alias("closest_country_area"))


def _cohort(pairs: DataFrame) -> DataFrame:
    """Pairs with forest and land area known in both years."""
    return pairs.where(F.col("f0").isNotNull() & F.col("a0").isNotNull()
                       & F.col("f1").isNotNull() & F.col("a1").isNotNull())


def group_share(panel: DataFrame, t0: int, t1: int, group_col: str = "region0", out_col: str = "region",
                exclude_total: str | None = None, with_count: bool = False) -> DataFrame:
    """Forest share of land per group in both years, as ratios of sums over one cohort.

    Groups use the t0 labels; NULL is a group of its own. ``percent_change`` is the
    difference of the two rounded shares, in points.
    """
    cohort = _cohort(period_pairs(panel, t0, t1))
    if exclude_total is not None:
        cohort = cohort.where(~F.col("name0").eqNullSafe(F.lit(exclude_total)))
    aggs = [F.sum("f0").alias("sf0"), F.sum("a0").alias("sa0"), F.sum("f1").alias("sf1"), F.sum("a1").alias("sa1")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("entities"))
    g = cohort.groupBy(F.col(group_col).alias(out_col)).agg(*aggs)
    p0 = percent(F.col("sf0"), F.col("sa0"))
    p1 = percent(F.col("sf1"), F.col("sa1"))
    out = g.select(out_col, p0.alias(f"forest_percent_{t0}"), p1.alias(f"forest_percent_{t1}"),
                   *(["entities"] if with_count else []))
    return out.withColumn("percent_change", rounded_difference(F.col(f"forest_percent_{t1}"), F.col(f"forest_percent_{t0}"))) \
              .select(out_col, f"forest_percent_{t0}", f"forest_percent_{t1}", "percent_change",
                      *(["entities"] if with_count else []))


def total_share(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """The total entity's stored share in each year, folded into one wide row."""
    return (panel.where((F.col("country_name") == F.lit(total_name)) & F.col("year").isin(t0, t1))
            .groupBy(F.col("country_name").alias("region"))
            .agg(F.max(F.when(F.col("year") == F.lit(t0), F.col("percent_forest"))).alias(f"forest_percent_{t0}"),
                 F.max(F.when(F.col("year") == F.lit(t1), F.col("percent_forest"))).alias(f"forest_percent_{t1}")))


def regional_outlook(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """Regional report: per-region shares and their change, the total row first.

    When no region is named like the total entity, the total entity's own stored share is
    added as that row. The change is NULL for the NULL region.
    """
    g = group_share(panel, t0, t1)
    world = total_share(panel, t0, t1, total_name).join(g.select("region"), "region", "left_anti")
    world = world.withColumn("percent_change", rounded_difference(F.col(f"forest_percent_{t1}"), F.col(f"forest_percent_{t0}")))
    out = g.unionByName(world).withColumn(
        "percent_change", F.when(F.col("region").isNull(), F.lit(None).cast("double")).otherwise(F.col("percent_change")))
    return out.orderBy(F.when(F.col("region") == F.lit(total_name), 0).otherwise(1), F.col("region").asc_nulls_last())


def _change_cols(pairs: DataFrame) -> DataFrame:
    change = F.col("f1") - F.col("f0")
    pct = F.when(F.col("f0") > 0, percent(change, F.col("f0")))
    return pairs.withColumn("change", change).withColumn("pct", pct)


def _ranked(df: DataFrame, value: Column, ascending: bool, k: int) -> DataFrame:
    order = [value.asc_nulls_last() if ascending else value.desc_nulls_last(), F.col("country_code").asc(),
             F.col("f0").asc(), F.col("f1").asc()]
    return df.orderBy(*order).limit(k)


def loss_and_gain_lists(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME,
                        k_gain_abs: int = 2, k_gain_pct: int = 1, k_loss_abs: int = 5, k_loss_pct: int = 5) -> dict:
    """Top gainers and losers, by absolute and by percent change.

    Gain lists need a strict increase; loss lists have no such test. Percent lists need a
    positive first-year value. Ties go to the smaller code. Each list is a global top-k
    (every task keeps its best k before the final merge).
    """
    named = _change_cols(_named(period_pairs(panel, t0, t1), total_name)
                         .where(F.col("f0").isNotNull() & F.col("f1").isNotNull()))
    gain = named.where(F.col("f1") > F.col("f0"))
    return {
        "SUCCESS_ABSOLUTE": _ranked(gain, F.col("change"), False, k_gain_abs),
        "SUCCESS_PERCENT": _ranked(gain.where(F.col("f0") > 0), F.col("pct"), False, k_gain_pct),
        "CONCERN_ABSOLUTE": _ranked(named, F.col("change"), True, k_loss_abs),
        "CONCERN_PERCENT": _ranked(named.where(F.col("f0") > 0), F.col("pct"), True, k_loss_pct),
    }


def final_year_shares(panel: DataFrame, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """Non-total rows of the final year with a share, and their band."""
    return (panel.where((F.col("year") == F.lit(t1)) & (F.col("country_name") != F.lit(total_name))
                        & F.col("percent_forest").isNotNull())
            .withColumn("band", share_band(F.col("percent_forest"))))


def band_counts(panel: DataFrame, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """Entities per non-empty share band in the final year: (quartile, countries)."""
    return (final_year_shares(panel, t1, total_name).groupBy(F.col("band").alias("quartile"))
            .agg(F.count(F.lit(1)).alias("countries")))


def count_above_benchmark(panel: DataFrame, t1: int, benchmark: str, total_name: str = TOTAL_NAME) -> DataFrame:
    """One row: how many final-year entities have a share strictly above the benchmark's.

    The benchmark share is a scalar subquery, so a missing benchmark counts 0; if its
    row is repeated with several shares, the highest one counts.
    """
    rows = final_year_shares(panel, t1, total_name)
    bench = panel.where((F.col("year") == F.lit(t1)) & (F.col("country_name") == F.lit(benchmark))) \
                 .select(F.max("percent_forest")).scalar()
    return rows.agg(F.count_if(F.col("percent_forest") > bench).alias("above"))


def country_detail(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME,
                   benchmark: str = "Norvane Union", top_band_above: float = 75.0) -> DataFrame:
    """The stacked country report: gainers, losers, band counts, top band, benchmark count."""
    lists = loss_and_gain_lists(panel, t0, t1, total_name)
    null_s = F.lit(None).cast("string")
    parts = []
    for tag in ("CONCERN_ABSOLUTE", "CONCERN_PERCENT", "SUCCESS_ABSOLUTE", "SUCCESS_PERCENT"):
        value = "change" if tag.endswith("ABSOLUTE") else "pct"
        parts.append(lists[tag].select(F.lit(tag).alias("query_type"), F.col("name0").alias("country_name"),
                                       F.col("region0").alias("region"), F.col(value).cast("double").alias("change_value"),
                                       null_s.alias("quartile")))
    parts.append(band_counts(panel, t1, total_name).select(
        F.lit("QUARTILE_COUNT").alias("query_type"), F.col("quartile").alias("country_name"), null_s.alias("region"),
        F.col("countries").cast("double").alias("change_value"), F.col("quartile")))
    parts.append(final_year_shares(panel, t1, total_name).where(F.col("percent_forest") > F.lit(top_band_above)).select(
        F.lit("TOP_QUARTILE").alias("query_type"), "country_name", "region",
        F.col("percent_forest").alias("change_value"), F.lit(BAND_LABELS[-1]).alias("quartile")))
    parts.append(count_above_benchmark(panel, t1, benchmark, total_name).select(
        F.lit("US_COMPARISON").alias("query_type"), F.lit("Countries above US").alias("country_name"),
        null_s.alias("region"), F.col("above").cast("double").alias("change_value"), null_s.alias("quartile")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.col("query_type").asc(), F.col("change_value").desc())


def group_extremes(outlook: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """Highest- and lowest-share region in each report year (ties: first name in binary order)."""
    regions = outlook.where(F.col("region").isNotNull() & (F.col("region") != F.lit(total_name)))
    long = regions.select("region", F.explode(F.array(
        F.struct(F.lit(t0).alias("year"), F.col(f"forest_percent_{t0}").alias("share")),
        F.struct(F.lit(t1).alias("year"), F.col(f"forest_percent_{t1}").alias("share")))).alias("p")) \
        .select("region", "p.year", "p.share").where(F.col("share").isNotNull())
    agg = long.groupBy("year").agg(
        F.min(F.struct((-F.col("share")).alias("neg"), F.col("region"), F.col("share"))).alias("hi"),
        F.min(F.struct(F.col("share"), F.col("region"))).alias("lo"))
    return agg.select(F.col("year").cast("int").alias("year"), F.col("hi.region").alias("highest_region"),
                      F.col("hi.share").alias("highest_percent"), F.col("lo.region").alias("lowest_region"),
                      F.col("lo.share").alias("lowest_percent"))


def declining_groups(outlook: DataFrame, total_name: str = TOTAL_NAME) -> DataFrame:
    """Regions whose share fell; a NULL change is not a fall."""
    return outlook.where((F.col("percent_change") < 0) & ~F.col("region").eqNullSafe(F.lit(total_name)))


def loss_list_overlap(panel: DataFrame, t0: int, t1: int, k: int = 5, total_name: str = TOTAL_NAME) -> DataFrame:
    """Codes that are in both loss lists, with the labels of their best-ranked entry."""
    lists = loss_and_gain_lists(panel, t0, t1, total_name, k_loss_abs=k, k_loss_pct=k)
    absolute = lists["CONCERN_ABSOLUTE"].withColumn(
        "pos", F.row_number().over(Window.orderBy(F.col("change"), F.col("country_code"), F.col("f0"), F.col("f1"))))
    both = absolute.join(lists["CONCERN_PERCENT"].select("country_code").distinct(), "country_code", "left_semi")
    return both.groupBy("country_code").agg(F.min(F.struct("pos", "name0", "region0")).alias("b")).select(
        "country_code", F.col("b.name0").alias("country_name"), F.col("b.region0").alias("region"))


def loss_list_by_group(panel: DataFrame, t0: int, t1: int, k: int = 5, total_name: str = TOTAL_NAME) -> DataFrame:
    """How many entries of the percent-loss list fall in each region."""
    lists = loss_and_gain_lists(panel, t0, t1, total_name, k_loss_pct=k)
    return lists["CONCERN_PERCENT"].groupBy(F.col("region0").alias("region")).agg(F.count(F.lit(1)).alias("entries"))


def modal_band(panel: DataFrame, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """The band with the most entities (ties: the lower band)."""
    counts = band_counts(panel, t1, total_name)
    return counts.orderBy(F.col("countries").desc(), band_rank(F.col("quartile")).asc()).limit(1)


def income_group_share(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """The regional report regrouped by income group, without the total entity."""
    return group_share(panel, t0, t1, group_col="income0", out_col="income_group",
                       exclude_total=total_name, with_count=True)


def _non_total(panel: DataFrame, total_name: str) -> DataFrame:
    return panel.where(F.col("country_name").isNotNull() & (F.col("country_name") != F.lit(total_name)))


def region_share_series(panel: DataFrame, total_name: str = TOTAL_NAME) -> DataFrame:
    """Yearly share per region over every year present, each year over its own rows."""
    rows = _non_total(panel, total_name).where(F.col("forest_area_sqkm").isNotNull() & F.col("total_area_sqkm").isNotNull())
    return rows.groupBy("region", "year").agg(
        percent(F.sum("forest_area_sqkm"), F.sum("total_area_sqkm")).alias("forest_percent"),
        F.count(F.lit(1)).alias("rows"))


def band_counts_by_year(panel: DataFrame, total_name: str = TOTAL_NAME) -> DataFrame:
    """Rows per (year, share band), for every year."""
    rows = _non_total(panel, total_name).where(F.col("percent_forest").isNotNull())
    return rows.groupBy("year", share_band(F.col("percent_forest")).alias("quartile")).agg(
        F.count(F.lit(1)).alias("countries"))


def band_transitions(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """Pairs per (band in t0, band in t1)."""
    pairs = _named(period_pairs(panel, t0, t1), total_name).where(F.col("s0").isNotNull() & F.col("s1").isNotNull())
    return pairs.groupBy(share_band(F.col("s0")).alias(f"band_{t0}"), share_band(F.col("s1")).alias(f"band_{t1}")) \
                .agg(F.count(F.lit(1)).alias("countries"))


def top_losses_by_group(panel: DataFrame, t0: int, t1: int, k: int = 5, total_name: str = TOTAL_NAME) -> DataFrame:
    """The k smallest changes within each region (no change < 0 test).

    ``row_number() <= k`` over the region lets Spark keep only k rows per region in each
    task before the shuffle, so a large region costs no more than a small one.
    """
    pairs = _named(period_pairs(panel, t0, t1), total_name).withColumn("change", F.col("f1") - F.col("f0")) \
        .where(F.col("change").isNotNull())
    w = Window.partitionBy("region0").orderBy(F.col("change").asc(), F.col("country_code").asc(),
                                              F.col("f0").asc(), F.col("f1").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("region0").alias("region"), F.col("rank").cast("int").alias("rank"), "country_code",
                         F.col("name0").alias("country_name"), "change")


def consecutive_year_change(panel: DataFrame) -> DataFrame:
    """Change between each (code, year - 1) row and each (code, year) row."""
    prev = panel.select("country_code", (F.col("year") + 1).alias("year"), F.col("forest_area_sqkm").alias("forest_prev"))
    curr = panel.select("country_code", "year", F.col("forest_area_sqkm").alias("forest_curr"))
    change = F.col("forest_curr") - F.col("forest_prev")
    return prev.join(curr, ["country_code", "year"], "inner").select(
        "country_code", F.col("year").cast("int").alias("year"), "forest_prev", "forest_curr",
        change.alias("change"), percent(change, F.col("forest_prev")).alias("percent_change"))


def panel_input_validation(forest: DataFrame, land: DataFrame, regions: DataFrame,
                           first_year: int = 1990, last_year: int = 2016) -> DataFrame:
    """Key problems of the raw panel tables, one row per (table, rule, code, year).

    Reports only; the reports run regardless. Missing years are found by expanding each
    code's distinct set to the expected span (a fixed number of years per code) and
    anti-joining the years present.
    """
    null_year = F.lit(None).cast("int")
    out = []
    for name, df, measure in (("forest_area", forest, "forest_area_sqkm"), ("land_area", land, "total_area_sq_mi")):
        keyed = df.select("country_code", "year", measure)
        dup = keyed.groupBy("country_code", "year").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        out.append(dup.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"), "country_code", "year"))
        out.append(keyed.where(F.col(measure).isNull()).select(
            F.lit(name).alias("table_name"), F.lit("null_value").alias("rule"), "country_code", "year"))
        codes = keyed.select("country_code").distinct()
        expected = codes.select("country_code", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
        present = keyed.select("country_code", "year").distinct()
        out.append(expected.join(present, ["country_code", "year"], "left_anti").select(
            F.lit(name).alias("table_name"), F.lit("missing_year").alias("rule"), "country_code", "year"))
        out.append(codes.join(regions.select("country_code"), "country_code", "left_anti").select(
            F.lit(name).alias("table_name"), F.lit("no_region").alias("rule"), "country_code", null_year.alias("year")))
    out.append(land.where(F.col("total_area_sq_mi") == 0).select(
        F.lit("land_area").alias("table_name"), F.lit("zero_area").alias("rule"), "country_code", "year"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.distinct()


def forest_trend_slope(forest: DataFrame) -> DataFrame:
    """Least-squares slope of forest area on year per code, over rows with a measure.

    ``covar_pop(year, area) / var_pop(year)``; NULL with fewer than two distinct years.
    """
    known = F.col("forest_area_sqkm").isNotNull()
    year = F.when(known, F.col("year").cast("double"))
    g = forest.groupBy("country_code").agg(
        F.count("forest_area_sqkm").alias("points"),
        F.covar_pop(year, F.col("forest_area_sqkm")).alias("cov"),
        F.var_pop(year).alias("var"),
        F.min(year).alias("y_min"), F.max(year).alias("y_max"))
    return g.select("country_code", "points",
                    F.when(F.col("y_min") < F.col("y_max"), F.col("cov") / F.col("var")).alias("slope"))


def share_quantiles(panel: DataFrame, t1: int, total_name: str = TOTAL_NAME, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of final-year shares per region (rank error about n / accuracy)."""
    rows = _non_total(panel, total_name).where((F.col("year") == F.lit(t1)) & F.col("percent_forest").isNotNull())
    g = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("entities"),
        F.percentile_approx("percent_forest", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("region", "entities", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def forest_forecast(forest: DataFrame, horizon: int = 10, end_year: int | None = None) -> DataFrame:
    """Linear-trend forecast of each entity's forest area for the years after the panel.

    Repeated (code, year) rows are first collapsed to their median, so one stray copy
    does not tilt the line. Then ordinary least squares of area on year is fitted per code
    (closed form from aggregates: one pass, no per-entity Python) and extended ``horizon``
    years past the panel's last year, floored at 0. An entity with one known year stays
    flat. ``end_year`` defaults to the last year present in the data.
    """
    known = forest.where(F.col("forest_area_sqkm").isNotNull()).groupBy("country_code", "year").agg(
        F.percentile_approx("forest_area_sqkm", 0.5).alias("forest_area_sqkm"))
    fit = known.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.col("year").cast("double")).alias("my"),
        F.avg("forest_area_sqkm").alias("ma"),
        F.covar_pop(F.col("year").cast("double"), F.col("forest_area_sqkm")).alias("cov"),
        F.var_pop(F.col("year").cast("double")).alias("var"),
        F.max("year").alias("last_known_year"))
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("ma") - F.col("slope") * F.col("my"))
    end = F.lit(end_year) if end_year is not None else forest.agg(F.max("year")).scalar()
    years = F.sequence(end + 1, end + F.lit(horizon))
    out = fit.select("country_code", "points", "slope", "intercept", "last_known_year",
                     F.explode(years).alias("year"))
    forecast = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("year").cast("double"))
    return out.select("country_code", F.col("year").cast("int").alias("year"),
                      forecast.alias("forecast_forest_area_sqkm"), "slope", "points", "last_known_year")


def region_income_share(panel: DataFrame, t0: int, t1: int, total_name: str = TOTAL_NAME) -> DataFrame:
    """Forest share per (region, income group) in both years over the regional cohort.

    The two regroupings of the regional report crossed: same cohort (both years known),
    t0 labels, the total entity left out, NULL labels as groups of their own.
    """
    cohort = _cohort(period_pairs(panel, t0, t1)).where(~F.col("name0").eqNullSafe(F.lit(total_name)))
    g = cohort.groupBy(F.col("region0").alias("region"), F.col("income0").alias("income_group")).agg(
        F.sum("f0").alias("sf0"), F.sum("a0").alias("sa0"), F.sum("f1").alias("sf1"), F.sum("a1").alias("sa1"),
        F.count(F.lit(1)).alias("entities"))
    p0, p1 = percent(F.col("sf0"), F.col("sa0")), percent(F.col("sf1"), F.col("sa1"))
    out = g.select("region", "income_group", p0.alias(f"forest_percent_{t0}"), p1.alias(f"forest_percent_{t1}"),
                   "entities")
    return out.select("region", "income_group", f"forest_percent_{t0}", f"forest_percent_{t1}",
                      rounded_difference(F.col(f"forest_percent_{t1}"), F.col(f"forest_percent_{t0}")).alias("percent_change"),
                      "entities")


def top_gain_absolute(panel: DataFrame, t0: int, t1: int, k: int = 2, total_name: str = TOTAL_NAME) -> DataFrame:
    """The k largest strict increases (ties: smaller code)."""
    return loss_and_gain_lists(panel, t0, t1, total_name, k_gain_abs=k)["SUCCESS_ABSOLUTE"]


def top_gain_percent(panel: DataFrame, t0: int, t1: int, k: int = 1, total_name: str = TOTAL_NAME) -> DataFrame:
    """The k largest rounded percent increases, over positive first-year values."""
    return loss_and_gain_lists(panel, t0, t1, total_name, k_gain_pct=k)["SUCCESS_PERCENT"]


def top_loss_absolute(panel: DataFrame, t0: int, t1: int, k: int = 5, total_name: str = TOTAL_NAME) -> DataFrame:
    """The k smallest signed changes (no change < 0 test, so gainers can appear)."""
    return loss_and_gain_lists(panel, t0, t1, total_name, k_loss_abs=k)["CONCERN_ABSOLUTE"]


def top_loss_percent(panel: DataFrame, t0: int, t1: int, k: int = 5, total_name: str = TOTAL_NAME) -> DataFrame:
    """The k smallest rounded percent changes, over positive first-year values."""
    return loss_and_gain_lists(panel, t0, t1, total_name, k_loss_pct=k)["CONCERN_PERCENT"]


def top_band_members(panel: DataFrame, t1: int, above: float = 75.0, total_name: str = TOTAL_NAME) -> DataFrame:
    """Final-year entities with a share strictly above ``above``."""
    return final_year_shares(panel, t1, total_name).where(F.col("percent_forest") > F.lit(above)) \
        .select("country_code", "country_name", "region", "percent_forest")


def gap_filled_panel(forest: DataFrame, land: DataFrame, first_year: int, last_year: int, factor: float = SQ_MI_TO_SQ_KM) -> DataFrame:
    """One row per code and year, with gaps between reported years filled along a straight line.

    Different values of one code and year count as their mean. Nothing is carried beyond the first
    or last reported year. ``*_source`` says where a value comes from.
    """
    none, columns = F.lit(None).cast("double"), ["country_code", "year"]
    both = forest.select(*columns, F.col("forest_area_sqkm").alias("forest"), none.alias("land")) \
        .unionByName(land.select(*columns, none.alias("forest"), F.col("total_area_sq_mi").alias("land"))) \
        .where(F.col("year").between(first_year, last_year)).distinct()
    known = both.groupBy(*columns).agg(F.avg("forest").alias("forest"), F.avg("land").alias("land"))
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    grid = known.select("country_code").distinct().select("country_code", years).join(known, columns, "left")
    by_year = Window.partitionBy("country_code").orderBy("year")  # one row per year
    before, after = by_year.rowsBetween(Window.unboundedPreceding, -1), by_year.rowsBetween(1, Window.unboundedFollowing)

    def filled(name):
        point = F.when(F.col(name).isNotNull(), F.struct(F.col("year").alias("x"), F.col(name).alias("y")))
        a, b = F.last(point, ignorenulls=True).over(before), F.first(point, ignorenulls=True).over(after)
        return F.coalesce(F.col(name), a["y"] + (b["y"] - a["y"]) * (F.col("year") - a["x"]) / (b["x"] - a["x"]))

    def source(name):
        return F.when(F.col(name).isNotNull(), "reported").when(F.col(f"{name}_filled").isNotNull(), "interpolated").otherwise("missing")

    done = grid.select("*", filled("forest").alias("forest_filled"), (filled("land") * factor).alias("land_filled"))
    return done.select(*columns, F.col("forest_filled").alias("forest_area_sqkm"), source("forest").alias("forest_source"),
                       F.col("land_filled").alias("total_area_sqkm"), source("land").alias("land_source"),
                       (F.col("forest_filled") / F.nullif("land_filled", F.lit(0.0)) * 100).alias("percent_forest"))
