"""Parsing of delivered CSV files held as text in the ``feed_files`` table.

Each delivery's ``body`` is a whole CSV file: a header line, then records in
the 19-column staging order.  Quoted fields may hold commas, doubled quotes
and line breaks; lines end in LF or CRLF.

The work stays in JVM built-ins:

* ``regexp_extract_all`` cuts a body into records.  A record is a run of
  fields, quoted or free of line breaks, between commas; possessive
  quantifiers keep the regex linear and free of deep backtracking.
* ``from_csv`` splits a record into fields with Spark's CSV parser.
* the field count comes from the record with quoted sections removed.

Deliveries are independent, so the parse is a narrow projection and
``explode`` over the ``feed_files`` partitions; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType

from bazaarlake.sources.schema import STAGING_COLUMNS, STAGING_NAMES

# A quote opens a section only at the start of a field; elsewhere it is text.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,\r\n]*+|[^,\r\n]++)?+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
QUOTED_SECTION = r'(?<![^,])"(?:[^"]|"")*+"'
NULL_TOKENS = ("", "NA", "nan")
FIELD_COUNT = len(STAGING_NAMES)
_RAW_FIELDS = ", ".join(f"f{i} string" for i in range(FIELD_COUNT))
CSV_OPTIONS = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}

FEED_SCHEMA = "file_id bigint, file_name string, extracted_at timestamp, received_at timestamp, body string"


def feed_records(feed: DataFrame) -> DataFrame:
    """One row per record after the header: feed columns (without body),
    ``record_number`` (0-based) and ``raw`` (the record text without its
    line ending)."""
    keep = [c for c in feed.columns if c != "body"]
    exploded = feed.select(
        *keep,
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(RECORD_PATTERN), 0)).alias("pos", "raw"),
    )
    return exploded.where(F.col("pos") > 0).select(
        *keep, (F.col("pos") - 1).cast("int").alias("record_number"), "raw"
    )


def field_count(raw: Column) -> Column:
    """Number of fields: separators outside quoted sections, plus one."""
    unquoted = F.regexp_replace(raw, F.lit(QUOTED_SECTION), F.lit(""))
    return F.size(F.split(unquoted, ",", -1))


def _null_token(c: Column) -> Column:
    return F.when(~c.isin(*NULL_TOKENS), c)


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``n_fields`` and ``fields`` (struct f0..f18 of text, NULL tokens
    already NULL, missing trailing fields NULL, extra fields dropped).

    The parser's result is exploded, which gives one row a record: as a plain
    expression it would be copied into every test and cast of a field, and each
    copy would parse the record again.
    """
    parsed = F.explode(F.array(F.from_csv(F.col("raw"), _RAW_FIELDS, CSV_OPTIONS)))
    split = records.select("*", field_count(F.col("raw")).alias("n_fields"), parsed.alias("fields"))
    return split.withColumn(
        "fields",
        F.struct(*[_null_token(F.col(f"fields.f{i}")).alias(f"f{i}") for i in range(FIELD_COUNT)]),
    )


def _typed(text: Column, dtype) -> Column:
    if isinstance(dtype, BooleanType):
        up = F.upper(text)
        return F.when(up.isin("TRUE", "1"), F.lit(True)).when(up.isin("FALSE", "0"), F.lit(False))
    if isinstance(dtype, (LongType, IntegerType, DecimalType)):
        return text.try_cast(dtype)
    return text


def typed_columns(fields: str = "fields") -> list[Column]:
    """The 19 staging columns typed from the text fields; unparsable -> NULL."""
    return [
        _typed(F.col(f"{fields}.f{i}"), dtype).alias(name)
        for i, (name, dtype) in enumerate(STAGING_COLUMNS)
    ]


def bad_value(fields: str = "fields") -> Column:
    """True when a present field does not parse as its staging type."""
    checks = []
    for i, (_, dtype) in enumerate(STAGING_COLUMNS):
        text = F.col(f"{fields}.f{i}")
        if dtype.simpleString() != "string":
            checks.append(text.isNotNull() & _typed(text, dtype).isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def reject_reason(n_fields: Column, fields: str = "fields") -> Column:
    """'too_few_fields', 'too_many_fields', 'bad_value' or NULL for a good record."""
    return (
        F.when(n_fields < FIELD_COUNT, F.lit("too_few_fields"))
        .when(n_fields > FIELD_COUNT, F.lit("too_many_fields"))
        .when(bad_value(fields), F.lit("bad_value"))
    )


def parsed_records(feed: DataFrame) -> DataFrame:
    """Records with their field count, reject reason and typed columns."""
    recs = with_fields(feed_records(feed))
    keep = [c for c in feed.columns if c != "body"]
    return recs.select(
        *keep,
        "record_number",
        "raw",
        "n_fields",
        reject_reason(F.col("n_fields")).alias("reason"),
        *typed_columns(),
    )


def staging_load(feed: DataFrame) -> DataFrame:
    """Typed load by position: every record, unparsable or missing fields NULL."""
    recs = with_fields(feed_records(feed))
    return recs.select("file_id", "record_number", *typed_columns())


def tolerant_read(feed: DataFrame) -> DataFrame:
    """Text fields; records with too many fields skipped, short ones padded."""
    recs = with_fields(feed_records(feed)).where(F.col("n_fields") <= FIELD_COUNT)
    return recs.select(
        "file_id",
        "record_number",
        *[F.col(f"fields.f{i}").alias(name) for i, name in enumerate(STAGING_NAMES)],
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Rejected records with their reason and raw text."""
    recs = parsed_records(feed)
    return recs.where(F.col("reason").isNotNull()).select("file_id", "record_number", "reason", "raw")


def good_records(feed: DataFrame) -> DataFrame:
    """Records that pass: 19 fields, every present field of its type."""
    recs = parsed_records(feed)
    return recs.where(F.col("reason").isNull()).drop("reason", "raw", "n_fields")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One delivery per file name: the earliest received, then lowest file id."""
    first = feed.groupBy("file_name").agg(
        F.min_by("file_id", F.struct("received_at", "file_id")).alias("file_id")
    )
    return feed.join(first, on=["file_name", "file_id"], how="left_semi")


def inferred_read(feed: DataFrame) -> DataFrame:
    """Column names from the header and types inferred from the values.

    A column is bigint when every present value parses as one, else double,
    else boolean (True/False), else text.  Short records are padded with NULL,
    longer ones than the header are left out.  One aggregation decides the types;
    only its one-row result reaches the driver.
    """
    header = feed.select(
        F.regexp_extract(F.col("body"), r"^([^\r\n]*)", 1).alias("h")
    ).agg(F.min("h")).first()[0]
    names = [n.strip() for n in header.split(",")] if header else list(STAGING_NAMES)
    recs = with_fields(feed_records(feed)).where(F.col("n_fields") <= len(names))
    checks = []
    for i in range(len(names)):
        t = F.col(f"fields.f{i}")
        checks += [
            F.count_if(t.isNotNull() & t.try_cast("bigint").isNull()).alias(f"nl{i}"),
            F.count_if(t.isNotNull() & t.try_cast("double").isNull()).alias(f"nd{i}"),
            F.count_if(t.isNotNull() & ~F.upper(t).isin("TRUE", "FALSE")).alias(f"nb{i}"),
        ]
    votes = recs.agg(*checks).first()
    cols = [F.col("file_id"), F.col("record_number")]
    for i, name in enumerate(names):
        t = F.col(f"fields.f{i}")
        if votes[f"nl{i}"] == 0:
            cols.append(t.try_cast("bigint").alias(name))
        elif votes[f"nd{i}"] == 0:
            cols.append(t.try_cast("double").alias(name))
        elif votes[f"nb{i}"] == 0:
            cols.append((F.upper(t) == "TRUE").alias(name))
        else:
            cols.append(t.alias(name))
    return recs.select(*cols)
