"""Transformations over landed statistics records.

A record carries composite labels: ``measure_label`` is ``<month>月_<measure>`` and
``country_label`` is ``<code>_<name>``. These helpers split them, classify
measures, read value texts as numbers, select the datasets and month codes a
request would return, pair amounts with quantities and attach dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsledger.functions.text import (
    AMOUNT_MEASURE,
    QUANTITY2_MEASURE,
    token,
    ustrip,
    value_number,
    whole_number,
)

RECORD_COLUMNS = [
    "fetch_id",
    "dataset_id",
    "year",
    "month",
    "fetched_at",
    "cat01_code",
    "cat02_code",
    "measure_label",
    "customs",
    "country_label",
    "time_code",
    "year_label",
    "unit",
    "value",
]

# A record's identity across fetches: the request (dataset, period), the
# commodity, the month-and-measure code, the office and the destination.
RECORD_KEY = ["dataset_id", "year", "month", "cat01_code", "cat02_code", "customs", "country_label"]

# Amount and quantity rows of one trade observation share these columns.
PAIR_KEY = ["dataset_id", "year", "month", "cat01_code", "month_label", "customs", "country", "year_label"]

MASTER_LABEL_COLUMNS = [
    "section_no",
    "section_name",
    "chapter_no",
    "chapter_name",
    "level0",
    "level1",
    "level2",
    "level3",
    "level4",
    "level5",
    "unit2",
]


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``month_label``, ``measure`` and ``country`` split from the composite labels."""
    return df.withColumns(
        {
            "month_label": token("measure_label", 0),
            "measure": token("measure_label", 1),
            "country": token("country_label", 1),
        }
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add label tokens, ``is_amount``/``is_quantity`` flags, the numeric value and the nine-character flag."""
    return with_labels(df).withColumns(
        {
            "is_amount": F.coalesce(F.col("measure") == AMOUNT_MEASURE, F.lit(False)),
            "is_quantity": F.coalesce(F.col("measure") == QUANTITY2_MEASURE, F.lit(False)),
            "number": value_number("value"),
            "is_hs9": F.coalesce(F.length("cat01_code") == 9, F.lit(False)),
        }
    )


def amount_rows(df: DataFrame) -> DataFrame:
    return with_measures(df).where("is_amount")


def code_length_filter(df: DataFrame, length: int = 9) -> DataFrame:
    """Keep records whose commodity code has exactly ``length`` characters; nulls are dropped."""
    return df.where(F.length("cat01_code") == length)


def selected_catalog(catalog: DataFrame, kind: str = "HS") -> DataFrame:
    """Catalog rows of ``kind`` (exact, case-sensitive) whose trimmed year reads as a whole number."""
    return (
        catalog.where(F.col("kind") == F.lit(kind))
        .withColumn("year_int", whole_number("year"))
        .where(F.col("year_int").isNotNull())
    )


def month_code_rows(month_codes: DataFrame) -> DataFrame:
    """One row per month and category code: ``month`` (int), ``position`` (1 amount, 2 quantity-2), ``cat02_code``."""
    return month_codes.select(
        F.col("month").try_cast("int").alias("month"),
        F.posexplode(F.split("codes", ",")).alias("pos", "code"),
    ).select("month", (F.col("pos") + 1).alias("position"), ustrip("code").alias("cat02_code"))


def select_period_records(
    records: DataFrame,
    catalog: DataFrame,
    month_codes: DataFrame,
    kind: str = "HS",
    check_time_code: bool = False,
) -> DataFrame:
    """Records that a request for a ``kind`` dataset, its year and a month would return.

    The dataset must be in the catalog for the record's year and the category
    code must be one of the month's two codes; with ``check_time_code`` the
    record's period code must also be the year followed by ``000000``. Both
    dimension sides are small and reduced to distinct keys before the semi-joins.
    """
    if check_time_code:
        records = records.where(F.col("time_code") == F.concat(F.col("year").cast("string"), F.lit("000000")))
    datasets = (
        selected_catalog(catalog, kind)
        .select("dataset_id", F.col("year_int").alias("year"))
        .distinct()
    )
    codes = (
        month_codes.select(
            F.col("month").alias("month2"),
            F.explode(F.split("codes", ",")).alias("cat02_code"),
        )
        .select("month2", "cat02_code")
        .distinct()
    )
    with_month2 = records.withColumn("month2", F.format_string("%02d", "month"))
    kept = with_month2.join(datasets, ["dataset_id", "year"], "left_semi").join(
        codes, ["month2", "cat02_code"], "left_semi"
    )
    return kept.select(*records.columns)


def measure_split(records: DataFrame) -> DataFrame:
    """Amount and quantity-2 rows, with month, measure and country taken from the composite labels."""
    labelled = with_labels(records)
    kind = (
        F.when(F.col("measure") == AMOUNT_MEASURE, F.lit("amount"))
        .when(F.col("measure") == QUANTITY2_MEASURE, F.lit("quantity"))
    )
    return labelled.withColumn("measure_kind", kind).where(F.col("measure_kind").isNotNull()).select(
        "fetch_id",
        "dataset_id",
        "year",
        "month",
        "year_label",
        "month_label",
        "cat01_code",
        "customs",
        "country",
        "measure_kind",
        "unit",
        "value",
    )


def pair_amount_quantity(records: DataFrame) -> DataFrame:
    """Pair every amount row with every quantity-2 row of the same observation key.

    Keys compare null-safely; unpaired rows vanish and repeated rows multiply,
    as an inner join does. Both sides are shuffled on the key, so the work
    spreads over the cluster; adaptive skew handling splits a hot key.
    """
    split = measure_split(records)
    amounts = split.where(F.col("measure_kind") == "amount").select(
        *PAIR_KEY, F.col("value").alias("amount"), F.col("unit").alias("amount_unit")
    )
    quantities = split.where(F.col("measure_kind") == "quantity").select(
        *[F.col(k).alias(f"q_{k}") for k in PAIR_KEY], F.col("value").alias("quantity")
    )
    cond = [amounts[k].eqNullSafe(quantities[f"q_{k}"]) for k in PAIR_KEY]
    return amounts.join(quantities, cond, "inner").select(*PAIR_KEY, "amount", "amount_unit", "quantity")


def attach_master(facts: DataFrame, master: DataFrame) -> DataFrame:
    """Left-join every master row of the same year and code; unknown codes keep null labels.

    A code listed twice in the master gives two rows, as the published master
    does; ``hs_master_duplicate_codes`` reports such codes.
    """
    labels = master.select(F.col("year").alias("m_year"), F.col("hs_code").alias("m_code"), *MASTER_LABEL_COLUMNS)
    joined = facts.join(
        labels,
        (facts["year"] == labels["m_year"]) & (facts["hs_code"] == labels["m_code"]),
        "left",
    )
    return joined.drop("m_year", "m_code")


def attach_region(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Left-join the region of every country-table row whose country equals the fact's (null equals null)."""
    table = regions.select(F.col("country").alias("r_country"), "region")
    joined = facts.join(table, facts["country"].eqNullSafe(table["r_country"]), "left")
    return joined.drop("r_country")


TRADE_COLUMNS = [
    "dataset_id",
    "year",
    "month",
    "region",
    "country",
    "year_label",
    "month_label",
    "customs",
    "section_no",
    "section_name",
    "chapter_no",
    "chapter_name",
    "hs_code",
    "level0",
    "level1",
    "level2",
    "level3",
    "level4",
    "level5",
    "amount",
    "amount_unit",
    "quantity",
    "quantity_unit",
]


def trade_table(records: DataFrame, catalog: DataFrame, month_codes: DataFrame, master: DataFrame, regions: DataFrame) -> DataFrame:
    """The trade table: selected records, amount paired with quantity, nine-character codes, master labels, region.

    The code-length filter runs before the pairing join; it is a row-wise filter
    on a pairing key, so the result is the same and the join is smaller.
    """
    selected = code_length_filter(select_period_records(records, catalog, month_codes))
    paired = pair_amount_quantity(selected).withColumnRenamed("cat01_code", "hs_code")
    enriched = attach_region(attach_master(paired, master), regions)
    return enriched.withColumnRenamed("unit2", "quantity_unit").select(*TRADE_COLUMNS)
