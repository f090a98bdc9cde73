"""Participant-table profiling and cleaning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark import preset
from cohortspark.functions import zones
from cohortspark.functions.columns import (
    double_columns, numeric_columns, present_count, row_mean, season_columns, transform_target,
)
from cohortspark.operators import cleaning, profile
from cohortspark.sources import tables


def _people(spark: SparkSession, root: str) -> DataFrame:
    return tables.distinct_participants(spark, root)


def drop_sparse_columns(spark: SparkSession, root: str, min_present: int = 3) -> DataFrame:
    """Present count and missing share per column, and whether it keeps ``min_present`` values."""
    df = _people(spark, root)
    prof = profile.null_profile(df)
    rows = F.col("present") + F.col("missing")
    return prof.select(
        "column_name", "present",
        (F.lit(1.0) - F.try_divide(F.col("present").cast("double"), rows.cast("double"))).alias("missing_share"),
        (F.col("present") >= min_present).alias("kept"),
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Present and missing values per column, plus a '*' row of sums."""
    prof = profile.null_profile(_people(spark, root))
    total = prof.agg(F.lit("*").alias("column_name"), F.sum("present").cast("long").alias("present"),
                     F.sum("missing").cast("long").alias("missing"))
    return prof.unionByName(total)


def item_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Answered and unanswered questionnaire items per participant."""
    answered = present_count(preset.ITEMS)
    df = _people(spark, root).select("id", answered.alias("answered"))
    return df.select(
        "id", "answered", (F.lit(len(preset.ITEMS)) - F.col("answered")).alias("missing"),
        (F.col("answered") < len(preset.ITEMS)).alias("any_missing"), (F.col("answered") == 0).alias("all_missing"),
    )


def skipped_items(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of the skipped items of each labelled participant who skipped any."""
    skipped = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(i + 1)) for i, c in enumerate(preset.ITEMS)]))
    df = _people(spark, root).where(F.col("sii").isNotNull()).select("id", skipped.alias("skipped"))
    return df.where(F.size("skipped") > 0).select("id", "skipped", F.size("skipped").alias("n_skipped"))


def season_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Share of recorded instrument seasons equal to each season, agreement and absences."""
    df = _people(spark, root)
    cols = season_columns(df)
    present = F.size(F.col("_s"))
    arr = df.select("id", F.array_compact(F.array(*[F.col(c) for c in cols])).alias("_s"))
    def equal_to(season: str):
        return lambda v: v == F.lit(season)

    shares = {
        f"share_{s.lower()}": F.try_divide(F.size(F.filter("_s", equal_to(s))).cast("double"), present.cast("double"))
        for s in preset.SEASONS
    }
    single = (present > 0) & (F.size(F.array_distinct("_s")) == 1)
    return arr.select("id", *[e.alias(k) for k, e in shares.items()], single.alias("single_season"),
                      (F.lit(len(cols)) - present).alias("absent"))


def season_pairwise_match(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of season columns, whether both instruments were done in the same season."""
    df = _people(spark, root)
    cols = season_columns(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    structs = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.coalesce((F.col(a) == F.col(b)).cast("int"), F.lit(0)).alias("match"))
        for a, b in pairs
    ]
    out = df.select("id", F.explode(F.array(*structs)).alias("_p"))
    return out.select("id", "_p.col_a", "_p.col_b", "_p.match")


def season_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Season columns expanded into named 0/1 indicators, long form per participant and column."""
    df = _people(spark, root)
    cols = season_columns(df)
    longv = df.select("id", *cols).unpivot(["id"], cols, "column_name", "v")
    flags = {f"is_{s.lower()}": (F.coalesce(F.col("v") == F.lit(s), F.lit(False))).cast("int") for s in preset.SEASONS}
    other = (F.col("v").isNotNull() & ~F.col("v").isin(*preset.SEASONS)).cast("int")
    return longv.select("id", "column_name", *[e.alias(k) for k, e in flags.items()], other.alias("other"))


def polynomial_features(spark: SparkSession, root: str) -> DataFrame:
    """Degree-2 terms of height, weight and BMI without a bias term."""
    df = _people(spark, root).select("id", F.col("physical_height").alias("a"), F.col("physical_weight").alias("b"),
                                     F.col("physical_bmi").alias("c"))
    names = ["a", "b", "c"]
    terms = [(x, y) for i, x in enumerate(names) for y in names[i:]]
    return df.select("id", *names, *[(F.col(x) * F.col(y)).alias(f"{x}_{y}") for x, y in terms])


def _mask_columns(df: DataFrame) -> list[str]:
    return double_columns(df, exclude=[preset.AGE])


def zscore_mask(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Cells to mask: negative values and values beyond five population SDs of their column."""
    df = _people(spark, root)
    return cleaning.mask_reasons(df, _mask_columns(df), k=k)


def outlier_row_report(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Rows per outcome class that an extreme-or-negative row filter would drop."""
    df = _people(spark, root)
    flag = cleaning.outlier_row_flag(df, _mask_columns(df), k=k)
    out = df.select("sii", flag.alias("_drop")).groupBy("sii").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if("_drop").alias("rows_dropped"))
    return out.select("sii", "rows_before", "rows_dropped", (F.col("rows_before") - F.col("rows_dropped")).alias("rows_after"))


def iqr_filter(spark: SparkSession, root: str, col: str = "physical_heartrate") -> DataFrame:
    """Participants whose heart rate lies inside the column's Tukey fences."""
    kept = cleaning.iqr_filter(_people(spark, root), col)
    return kept.select("id", F.col(col).alias("value"))


def fitness_zone_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Fitness zone flags recomputed from measures, age and sex with the coded thresholds."""
    df = _people(spark, root)
    sex, age = F.col(preset.SEX), F.col(preset.AGE)
    sr = row_mean(["fgc_fgc_srl", "fgc_fgc_srr"])
    paq = F.coalesce(F.col("paq_c_paq_c_total"), F.col("paq_a_paq_a_total"))
    return df.select(
        "id",
        zones.sit_reach_zone(sex, age, sr).alias("sr_zone"),
        zones.curl_up_zone(sex, age, F.col("fgc_fgc_cu")).alias("cu_zone"),
        zones.push_up_zone(sex, age, F.col("fgc_fgc_pu")).alias("pu_zone"),
        zones.trunk_lift_zone(age, F.col("fgc_fgc_tl")).alias("tl_zone"),
        zones.activity_zone(age, paq).alias("paq_zone"),
    )


def missingness_by_instrument(spark: SparkSession, root: str) -> DataFrame:
    """Rows by number of missing cells per instrument and age."""
    df = _people(spark, root)
    groups = {g: [c for c in df.columns if c.startswith(g + "_")] for g in preset.INSTRUMENTS}
    groups = {g: cs for g, cs in groups.items() if cs}
    out = profile.missing_counts_by_group(df, groups, preset.AGE)
    return out.select("instrument", F.col(preset.AGE).alias("age"), "n_missing", "width", "rows")


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Daily internet-use categories per severity class, with their share of the class."""
    df = _people(spark, root).select("sii", F.col(preset.HOURS).alias("hours"))
    return profile.value_shares(df, "sii", "hours").select("sii", "hours", "count", "share")


def response_rate_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Share labelled, mean items answered and share complete, per age."""
    answered = present_count(preset.ITEMS)
    df = _people(spark, root).select(F.col(preset.AGE).alias("age"), "sii", answered.alias("_ans"))
    return df.groupBy("age").agg(
        F.count(F.lit(1)).alias("participants"),
        F.avg(F.col("sii").isNotNull().cast("double")).alias("labelled_share"),
        F.avg(F.col("_ans").cast("double")).alias("mean_answered"),
        F.avg((F.col("_ans") == len(preset.ITEMS)).cast("double")).alias("complete_share"),
    )


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, SD, min, quartiles and max of every numeric column."""
    df = _people(spark, root)
    return profile.describe(df, numeric_columns(df))


def measure_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of the questionnaire total."""
    return profile.histogram(_people(spark, root), preset.TOTAL, bins=10)


def box_stats_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of BMI per severity class."""
    out = profile.box_stats(_people(spark, root), "physical_bmi", "sii")
    return out.select("sii", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def _predictors(df: DataFrame) -> list[str]:
    return [c for c in numeric_columns(df) if not c.startswith("pciat_") and c != "sii"]


def target_correlations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top predictors by absolute correlation with the total, its log and its square."""
    df = _people(spark, root)
    preds = _predictors(df)
    targets = {"raw": "__t_raw", "log": "__t_log", "square": "__t_square"}
    wide = df.select(*preds, *[transform_target(F.col(preset.TOTAL), kind).alias(col) for kind, col in targets.items()])
    corr = profile.pairwise_correlations(wide, [*preds, *targets.values()], pairs="all")
    back = {v: k for k, v in targets.items()}
    tagged = corr.where(F.col("col_a").isin(*targets.values()) & ~F.col("col_b").isin(*targets.values()))
    tagged = tagged.where(F.col("r").isNotNull()).select(
        F.element_at(F.create_map(*[x for kv in back.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]), F.col("col_a")).alias("transform"),
        F.col("col_b").alias("column_name"), "r", F.abs("r").alias("abs_r"))
    w = Window.partitionBy("transform").orderBy(F.col("abs_r").desc(), F.col("column_name"))
    ranked = tagged.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("transform", F.col("rank").cast("int"), "column_name", "r", "abs_r")


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of all numeric columns, each pair once."""
    df = _people(spark, root)
    return profile.pairwise_correlations(df, numeric_columns(df))


def correlated_pairs(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Column pairs with ``threshold <= |r| < 1`` (|r| rounded to six decimals)."""
    corr = correlation_matrix(spark, root)
    rounded = F.round(F.abs("r"), 6)
    kept = corr.where(F.col("r").isNotNull() & (rounded >= threshold) & (rounded < 1.0))
    return kept.select("col_a", "col_b", "r", F.abs("r").alias("abs_r"))


def season_trend_lines(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of questionnaire total on age per questionnaire season."""
    df = _people(spark, root).where(
        F.col("pciat_season").isNotNull() & F.col(preset.AGE).isNotNull() & F.col(preset.TOTAL).isNotNull())
    x, y = F.col(preset.AGE), F.col(preset.TOTAL)
    g = df.groupBy(F.col("pciat_season").alias("season")).agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("_cxy"), F.var_samp(x).alias("_vx"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return g.select("season", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"))


def codebook_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Values breaking each codebook field's declared type or allowed values.

    The codebook is a dictionary with one row per column, so it is read to the Spark
    driver and compiled into a single aggregate over the participant table.
    """
    df = _people(spark, root)
    book = tables.read_table(spark, root, tables.CODEBOOK).collect()
    dtypes = dict(df.dtypes)
    aggs, meta = [], []
    for i, entry in enumerate(book):
        field, declared = entry["field"], entry["declared_type"]
        if field not in dtypes:
            meta.append((field, declared, None))
            continue
        c = F.col(field)
        present = c.isNotNull()
        numeric = declared != "str"
        out_cond = F.lit(False)
        if entry["allowed_values"] is not None:
            items = [s.strip(" ") for s in entry["allowed_values"].split(",")]
            if numeric:
                allowed = [float(s) for s in items if _is_number(s)]
                out_cond = ~c.cast("double").isin(*allowed) if allowed else F.lit(True)
            else:
                out_cond = ~c.isin(*items)
        frac = F.lit(False)
        if numeric and declared in ("int", "categorical int"):
            frac = c.cast("double") != F.floor(c.cast("double"))
        aggs += [F.count(c).alias(f"p{i}"), F.count_if(present & out_cond).alias(f"o{i}"),
                 F.count_if(present & frac).alias(f"f{i}")]
        meta.append((field, declared, i))
    row = df.agg(*aggs).first() if aggs else None
    out = []
    for field, declared, i in meta:
        if i is None:
            out.append((field, declared, 0, 0, 0))
        else:
            out.append((field, declared, row[f"p{i}"], row[f"o{i}"], row[f"f{i}"]))
    schema = "field string, declared_type string, present bigint, out_of_range bigint, not_integer bigint"
    return spark.createDataFrame(out, schema)


def _is_number(s: str) -> bool:
    try:
        float(s)
        return True
    except ValueError:
        return False


def approx_measure_quantiles(spark: SparkSession, root: str, accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Approximate quartiles and distinct counts of every numeric column (bounded sketches)."""
    df = _people(spark, root)
    cols = numeric_columns(df)
    longv = profile.long_values(df, cols)
    stats = longv.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.approx_count_distinct("value", rsd).alias("distinct_approx"),
    )
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    full = names.join(stats, "column_name", "left")
    return full.select("column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                       *[F.col("_q")[i].alias(nm) for i, nm in enumerate(["q25", "q50", "q75"])],
                       F.col("distinct_approx").cast("long").alias("distinct_approx"))
