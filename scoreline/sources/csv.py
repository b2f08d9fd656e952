"""Loading CSV files into typed tables.

Fields bind to the declared columns by position (header names are ignored);
empty and whitespace-only fields become NULL; other strings keep their padding
and are cut to the column's byte width. A value that does not convert, or a line
with too many or too few fields, fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.functions.text import blank_as_null, staged_string
from scoreline.operators.guards import fail_if
from scoreline.schemas import TableSpec

CORRUPT = "_corrupt_record"


def read_csv_strings(spark: SparkSession, path: str, columns: list[str], header: bool = True,
                     delimiter: str = ",", multiline: bool = True) -> DataFrame:
    """Read a CSV as strings bound to ``columns`` by position, with a column flagging
    lines whose field count differs. ``multiline`` allows quoted line breaks but
    reads each file in one task; turn it off for large files without them."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(schema)
            .option("header", header).option("sep", delimiter).option("quote", '"')
            .option("escape", '"').option("multiLine", multiline)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("enforceSchema", True).option("nullValue", "")
            .csv(path))


def has_blank_line(spark: SparkSession, path: str) -> bool:
    """Whether a CSV holds a blank line outside quotes, which Spark's CSV reader would skip.

    Only blank lines and those that open or close a quoted line break are looked at in
    their order; all others are passed over where they are read.
    """
    c = F.col
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("line"), (quotes % 2).alias("odd"),
        blank_as_null(c("value")).isNull().alias("blank")).where("blank OR odd = 1")
    before = Window.partitionBy("file").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1
    return not lines.withColumn("inside", inside).where("blank AND NOT inside").isEmpty()


def may_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field of a CSV may hold a line break: some line opens or closes a quote
    without its counterpart, or holds a carriage return before its end."""
    value = F.col("value")
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"')))
    lines = spark.read.text(path, lineSep="\n")
    return not lines.where((quotes % 2 == 1) | value.rlike(r"(?s)\r.")).isEmpty()


def stage_csv(spark: SparkSession, path: str, spec: TableSpec, header: bool = True,
              delimiter: str = ",", multiline: bool = True) -> DataFrame:
    """Typed, cleaned rows of a CSV file for the table ``spec``.

    Blank lines fail at once, as lines with too few fields; the other checks run when the
    result is computed (for example while it is written), so a failing file never
    reaches the target table. A file is read in parts unless a field may hold a line break.
    """
    if has_blank_line(spark, path):
        raise ValueError(f"{spec.name}: a blank line in {path}")
    raw = read_csv_strings(spark, path, spec.names, header, delimiter, multiline and may_span_lines(spark, path))
    raw = fail_if(raw, F.col(CORRUPT).isNotNull(),
                  F.concat(F.lit(f"{spec.name}: malformed line: "),
                           F.substring(F.col(CORRUPT), 1, 200)))
    out, bad = [], None
    for name, dtype in spec.columns:
        if isinstance(dtype, T.StringType):
            out.append(staged_string(F.col(name), spec.width(name)).alias(name))
            continue
        text = blank_as_null(F.col(name))
        value = text.try_cast(dtype)
        broken = text.isNotNull() & value.isNull()
        bad = broken if bad is None else bad | broken
        out.append(value.alias(name))
    typed = raw.select(*out, *([F.col(n).alias(f"_raw_{n}") for n, t in spec.columns
                                if not isinstance(t, T.StringType)]))
    if bad is not None:
        raw_bad = None
        for name, dtype in spec.columns:
            if isinstance(dtype, T.StringType):
                continue
            text = blank_as_null(F.col(f"_raw_{name}"))
            broken = text.isNotNull() & F.col(name).isNull()
            raw_bad = broken if raw_bad is None else raw_bad | broken
        typed = fail_if(typed, raw_bad, f"{spec.name}: a value does not fit its column type")
    return typed.select(*spec.names)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Exploratory read: columns named by the header, types inferred from values.

    Integer columns are widened to bigint; empty fields are NULL and other text is
    kept as it is. Inference scans the file once more, so declare schemas in jobs.
    """
    df = (spark.read.option("header", True).option("inferSchema", True).option("quote", '"')
          .option("escape", '"').option("multiLine", multiline and may_span_lines(spark, path)).csv(path))
    return df.select(*[F.col(f.name).cast("long").alias(f.name)
                       if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                       else F.col(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as CSV that :func:`stage_csv` reads back unchanged: quotes
    doubled, padding kept, NULL as an empty field."""
    (df.write.mode("errorifexists").option("header", header).option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("nullValue", "")
     .csv(path))
