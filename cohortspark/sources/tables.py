"""Readers and writers for the cohort tables.

Every reader declares its column types instead of inferring them: an id made only of
digits must stay text, and measures stay nullable doubles.  Floating NaN is turned into
NULL at ingest so that Spark aggregates skip it the way the analyses expect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

PARTICIPANTS = "participants"
SCORING_PARTICIPANTS = "scoring_participants"
SERIES = "series"
SCORING_SERIES = "scoring_series"
DAY_SERIES = "day_series"
SERIES_FOLDERS = "series_folders"
CODEBOOK = "codebook"

# The two upload roots of the sample series and the table each one is stored in.
SERIES_ROOTS = {"train": SERIES, "scoring": SCORING_SERIES}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder, NaN floats turned into NULL."""
    df = spark.read.parquet(table_path(root, name))
    return nan_to_null(df)


def nan_to_null(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace NaN by NULL in every floating column except ``keep``."""
    fixes: dict[str, Column] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)) and f.name not in keep:
            fixes[f.name] = F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
    return df.withColumns(fixes) if fixes else df


def read_csv_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a headered CSV export; an empty field is missing.

    Pass ``schema`` to keep ids as text; without it every column is read as a string.
    """
    reader = spark.read.option("header", True).option("emptyValue", None)
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    return nan_to_null(df)


def distinct_participants(spark: SparkSession, root: str, name: str = PARTICIPANTS) -> DataFrame:
    """Participant rows with exact repeats kept once.

    Rows that share an id are whole-row copies, so de-duplicating on the key alone is
    exact and shuffles only by ``id`` instead of hashing all 82 columns.
    """
    return read_table(spark, root, name).dropDuplicates(["id"])


# Sample columns whose NaN means "no value" and that feed averages.
SERIES_MEASURES = ("enmo", "anglez", "light", "battery_voltage")


def read_series(spark: SparkSession, root: str, name: str = SERIES, keep_nan_enmo: bool = False) -> DataFrame:
    """Wrist-sensor samples of one root.

    NaN measures become NULL (``enmo`` keeps NaN when ``keep_nan_enmo`` is set, for the
    checks that must tell a stored NaN apart).  Flags and keys are left as stored so that
    filters on them, such as the wear flag, are pushed into the Parquet scan.
    """
    df = spark.read.parquet(table_path(root, name))
    measures = [c for c in SERIES_MEASURES if not (keep_nan_enmo and c == "enmo")]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("float")) for c in measures if c in df.columns})


def read_series_roots(spark: SparkSession, root: str, roots: dict[str, str] | None = None) -> DataFrame:
    """Samples of several upload roots stacked, each tagged with a ``root`` column."""
    roots = roots or SERIES_ROOTS
    frames = [read_series(spark, root, name).withColumn("root", F.lit(tag)) for tag, name in roots.items()]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error") -> None:
    """Write a stage result; Parquet between stages, headered CSV for hand-off.  An existing ``path`` is an error, never replaced unasked."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def write_predictions(df: DataFrame, path: str, key: str = "id", label: str = "sii", fmt: str = "csv") -> None:
    """Write the ``(id, sii)`` prediction table."""
    write_table(df.select(key, label), path, fmt=fmt)
