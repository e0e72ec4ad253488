"""Summary reports over delimited, whitespace and XML inputs.

* Medal totals per country for one sport (case-insensitive), and totals by any
  column, from tab-separated result lines.
* Housing survey: mean house age and highest crime rate overall and per zone,
  from whitespace-separated lines, in one rollup aggregate.
* Average 'L*W' dimensions per location after joining people to places.
* Patent citations from XML with a scalable global serial number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.windows import serial_number
from sluice.plans.reports import ranked
from sluice.session import new_run_dir
from sluice.sinks.files import write_delimited
from sluice.sources.files import read_delimited_typed, read_whitespace, read_xml

MEDAL_SCHEMA = ("name string, age int, country string, year int, closing_date string, sport string, "
                "gold int, silver int, bronze int, total int")
HOUSING_FIELDS = ((0, "crime"), (1, "zone"), (5, "rooms"), (6, "age"))
PEOPLE_SCHEMA = "name string, age string, title string, salary string, dimensions string"
PLACES_SCHEMA = "name string, location string"
# Declared shape of a citation element, so no inference pass runs over the XML.
CITATION_SCHEMA = "_category string, `document-id` struct<country: string, `doc-number`: string>"


def read_medals(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited_typed(spark, path, MEDAL_SCHEMA, sep="\t", header=False)


def medals_by_country(results: DataFrame, sport: str = "swimming", k: int = 20) -> DataFrame:
    """Total medals per country in one sport (case-insensitive), top k."""
    per = results.where(F.lower(F.trim("sport")) == sport.lower()) \
        .groupBy("country").agg(F.sum("total").alias("medals"))
    return ranked(per, [F.col("medals").desc(), F.col("country").asc()], k, ["country", "medals"])


def medal_totals(results: DataFrame) -> DataFrame:
    """Total medals per year and per country over all sports, in one pass; results that
    lack either are left out of both totals."""
    known = results.where("year IS NOT NULL AND country IS NOT NULL")
    members = F.array(F.struct(F.lit("year").alias("total_by"), F.col("year").cast("string").alias("member")),
                      F.struct(F.lit("country").alias("total_by"), F.col("country").alias("member")))
    return known.groupBy("year", "country").agg(F.sum("total").alias("n")).select("n", F.inline(members)) \
        .groupBy("total_by", "member").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("medals"))


def read_housing(spark: SparkSession, path: str) -> DataFrame:
    return read_whitespace(spark, path, [p for p, _ in HOUSING_FIELDS], [n for _, n in HOUSING_FIELDS])


def housing_summary(houses: DataFrame) -> DataFrame:
    """Mean age and highest crime per zone plus the overall row (zone NULL,
    level 'all'), in one rollup aggregate."""
    return houses.rollup("zone").agg(F.avg("age").alias("mean_age"), F.max("crime").alias("max_crime"),
                                     F.grouping("zone").alias("_g")) \
        .select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("zone")).alias("level"),
                "zone", "mean_age", "max_crime")


def average_dimensions(people: DataFrame, places: DataFrame) -> DataFrame:
    """Join people to places by name; average both parts of 'L*W' per location."""
    parts = F.split(F.col("dimensions"), r"\*")
    joined = people.join(places, "name").select(
        "location", F.get(parts, 0).try_cast("double").alias("l"), F.get(parts, 1).try_cast("double").alias("w"))
    avg = joined.groupBy("location").agg(F.avg("l").alias("avg_length"), F.avg("w").alias("avg_width"))
    return avg.withColumn("dimensions", F.concat(F.col("avg_length").cast("string"), F.lit("*"),
                                                 F.col("avg_width").cast("string")))


def citations(spark: SparkSession, xml: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Category, country and non-NULL document number of each citation, type
    'General', numbered serially by document number."""
    doc = F.col("document-id")
    rows = xml.select(F.col("_category").cast("string").alias("category"),
                      doc["country"].cast("string").alias("country"),
                      doc["doc-number"].cast("string").alias("doc_number")) \
        .where(F.col("doc_number").isNotNull()).withColumn("type", F.lit("General"))
    return serial_number(spark, rows, ["doc_number", "category", "country"], work_dir=work_dir)


# ---------------------------------------------------------------- jobs

def medals_job(spark: SparkSession, path: str, sport: str = "swimming") -> DataFrame:
    return medals_by_country(read_medals(spark, path), sport)


def housing_job(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Summary, with the per-zone means exported as CSV."""
    out = out_dir or new_run_dir(spark, "housing")
    summary = housing_summary(read_housing(spark, path))
    summary.write.mode("errorifexists").parquet(f"{out}/summary")
    stored = spark.read.parquet(f"{out}/summary")
    write_delimited(stored.where(F.col("level") == "zone").select("zone", "mean_age"), f"{out}/zone_age")
    return stored


def dimensions_job(spark: SparkSession, people_path: str, places_path: str) -> DataFrame:
    people = read_delimited_typed(spark, people_path, PEOPLE_SCHEMA, header=False)
    places = read_delimited_typed(spark, places_path, PLACES_SCHEMA, header=False)
    return average_dimensions(people, places)


def citation_job(spark: SparkSession, xml_path: str, out_dir: str | None = None) -> DataFrame:
    """Extract citations and save them as a table."""
    out = out_dir or new_run_dir(spark, "citations")
    citations(spark, read_xml(spark, xml_path, "patcit", CITATION_SCHEMA), f"{out}/work") \
        .write.mode("errorifexists").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")
