"""Read and write the manually maintained city list, a UTF-8 CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITY_COLUMNS = "id bigint, cityname string, countryname string, regionname string"

# Quotes are escaped by doubling, as in spreadsheet exports. Whitespace is preserved because product city
# names have the same trailing spaces as this list. An empty field is null, and "" is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted empty field as null unless `nullValue` is set to another string.
_NULL_SENTINEL = chr(0xFFFF)


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the city list verbatim. A header mismatch or malformed record fails the job that reads it."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=CITY_COLUMNS,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        unescapedQuoteHandling="RAISE_ERROR",
    )


def write_city_list(cities: DataFrame, output_dir: str) -> None:
    """Write cities to a new directory as editable CSV that round-trips through `read_city_list`."""
    cities.select("id", "cityname", "countryname", "regionname").write.options(
        **_CSV_OPTIONS
    ).csv(output_dir)
