"""Batch jobs that answer logged chat requests by joining them to the service's lookup data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    isnull,
    when,
)

from sightloom.functions.requests import (
    render_template,
    build_reply_json,
    build_selection_json,
)
from sightloom.functions.tags import rank_tags
from sightloom.operators.chat import match_gallery_rule, parse_requests
from sightloom.operators.joins import lookup_join
from sightloom.operators.ordering import first_per_key
from sightloom.session import run_concurrently, pin, new_scratch_dir
from sightloom.sources import storage
from sightloom.sources.tables import read_table, repartition_small_scan, table_paths

# Reply templates and the source labels included in replies.
PREREQUISITE_REPLY = "Prerequisites for tutorial {asked}: {prerequisite}"
TUTORIAL_REPLY = "Tutorial {asked} is on {held_on}. Its about {description}"
TAG_FOUND_REPLY = "Image {image} has {contains}"
TAG_MISSING_REPLY = "Image {image} is not {contains}"
TAG_LIST_REPLY = "Image has [{tag_list}]"
TUTORIAL_SOURCE = "tutorial database"
IMAGE_SOURCE = "image database"


def read_requests(
    spark: SparkSession, requests_path: str, output_path: str, condition: Column
) -> DataFrame:
    """Parse and deduplicate the requests matching ``condition``; quarantine non-JSON chat bodies.

    Deduplication runs after parsing, so valid rows are shuffled without their bodies.
    """
    request_log = repartition_small_scan(
        read_table(spark, requests_path, "web_requests")
    ).filter(condition)
    parsed = parse_requests(request_log.select("request_id", "endpoint", "body"))
    is_malformed = ~col("is_json") & ~col("endpoint").eqNullSafe("upload")
    parsed = parsed.drop("utterance").withColumn(
        "body", when(is_malformed, col("body"))
    )
    parsed = pin(parsed.dropDuplicates(["request_id"]))
    storage.quarantine(
        parsed.filter(is_malformed).select("request_id", "body"), output_path, "bodies"
    )
    return parsed.select("request_id", "endpoint", "parameters")


def answer_tutorial_questions(
    spark: SparkSession, requests_path: str, records_path: str, output_path: str
) -> DataFrame:
    """Answer each tutorial request with its prerequisites, or with its date and description."""
    requests = read_requests(
        spark, requests_path, output_path, col("endpoint") == "tutorial"
    )
    questions = requests.select(
        "request_id",
        coalesce(_get_parameter("prerequisite"), _get_parameter("Tutorial")).alias(
            "asked"
        ),
        _get_parameter("prerequisite").isNotNull().alias("wants_prerequisite"),
    )
    fields = ("prerequisite", "held_on", "description")
    tutorials = _read_earliest_records(
        spark, records_path, "tutorials", "asked", *fields
    )
    speech = when(
        col("wants_prerequisite"), render_template(PREREQUISITE_REPLY)
    ).otherwise(render_template(TUTORIAL_REPLY))
    answers = lookup_join(questions, tutorials, ["asked"], "left")
    answers = pin(
        answers.select("request_id", "asked", "record_id", speech.alias("speech"))
    )
    _write_replies(answers, TUTORIAL_SOURCE, output_path)
    return answers


def answer_picture_questions(
    spark: SparkSession,
    requests_path: str,
    records_path: str,
    pictures_path: str,
    output_path: str,
) -> DataFrame:
    """Answer each image request with whether the image has a given tag, or with all its tags."""
    requests = read_requests(
        spark, requests_path, output_path, col("endpoint") == "image"
    )
    questions = requests.select(
        "request_id",
        *(_get_parameter(name).alias(name) for name in ("image", "contains")),
    )
    tags = read_table(spark, pictures_path, "image_files").select(
        col("file_path").alias("url"), rank_tags("concepts")["tag"].alias("tags")
    )
    records = _read_earliest_records(spark, records_path, "images", "image", "url")
    images = lookup_join(records, tags, ["url"], "left").drop("url")
    speech = (
        when(isnull("contains"), render_template(TAG_LIST_REPLY))
        .when(col("found"), render_template(TAG_FOUND_REPLY))
        .when(~col("found"), render_template(TAG_MISSING_REPLY))
    )
    answers = pin(
        lookup_join(questions, images, ["image"], "left")
        .withColumn("found", array_contains("tags", col("contains")))
        .withColumn("tag_list", array_join("tags", ", "))
        .select("request_id", "record_id", "found", speech.alias("speech"))
    )
    _write_replies(answers, IMAGE_SOURCE, output_path)
    return answers


def answer_gallery_requests(
    spark: SparkSession, requests_path: str, rules_path: str, output_path: str
) -> DataFrame:
    """Answer each gallery request with the image links and reply of the first matching rule."""
    requests, rule = run_concurrently(
        spark,
        lambda: read_requests(
            spark, requests_path, output_path, col("endpoint") == "gallery"
        ),
        lambda: match_gallery_rule(read_table(spark, rules_path, "agent_rules")),
    )
    answers = requests.withColumn("rule", rule).select(
        "request_id",
        "rule.rule_id",
        col("rule.entries").alias("links"),
        col("rule.reply").alias("speech"),
    )
    selections = answers.dropna(subset=["links"]).select(
        build_selection_json("links", "request_id")
    )
    run_concurrently(
        spark,
        lambda: _write_replies(answers, IMAGE_SOURCE, output_path),
        lambda: storage.write_lines(selections, f"{output_path}/selections"),
    )
    return answers


def tutorial_reply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every tutorial request, using the earliest record with the requested name."""
    input_paths = table_paths(data_dir, "web_requests", "lookup_docs")
    return answer_tutorial_questions(
        spark, *input_paths, new_scratch_dir(spark, "tutorial-replies")
    )


def image_tag_reply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request about an image's tags."""
    input_paths = table_paths(data_dir, "web_requests", "lookup_docs", "image_files")
    return answer_picture_questions(
        spark, *input_paths, new_scratch_dir(spark, "picture-replies")
    )


def gallery_reply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched rule, image links and reply for every gallery request."""
    input_paths = table_paths(data_dir, "web_requests", "agent_rules")
    return answer_gallery_requests(
        spark, *input_paths, new_scratch_dir(spark, "gallery-replies")
    )


def _get_parameter(name: str) -> Column:
    return col("parameters")[name]


def _read_earliest_records(
    spark: SparkSession,
    records_path: str,
    collection: str,
    key_column: str,
    *fields: str,
) -> DataFrame:
    """Read the earliest record per ``doc_name``, renaming that column to ``key_column``."""
    records = read_table(spark, records_path, "lookup_docs")
    records = records.filter(col("collection_name") == collection)
    renamed = records.withColumnRenamed("doc_name", key_column)
    return first_per_key(
        renamed.select(key_column, "record_id", *fields), [key_column], "record_id"
    )


def _write_replies(answers: DataFrame, source: str, output_path: str) -> None:
    replies = answers.dropna(subset=["speech"]).select(
        build_reply_json("speech", source, "request_id")
    )
    storage.write_lines(replies, f"{output_path}/replies")
