"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from sightloom.plans.captions import dataset, inference, next_word
from sightloom.plans.captions import training as caption_training
from sightloom.plans.chat import replies, uploads
from sightloom.plans.corpus import counts
from sightloom.plans.numeric import classification, clustering, ingest, regression
from sightloom.plans.photos import catalogue, features
from sightloom.plans.photos import training as photo_training
from sightloom.plans.transfer import cache, labelling, retrain
from sightloom.plans.video import frames, objects
from sightloom.plans.visual_words import codebooks, photos
from sightloom.session import build_session
from sightloom.sources import storage
from sightloom.streaming import monitor, scoring, selection


def run_query(
    spark: SparkSession, name: str, data_path: str, output_path: str | None = None
) -> DataFrame:
    """Run a query, such as plans.corpus.counts.word_counts, on a directory of standard tables."""
    module_name, _, function_name = name.rpartition(".")
    result = getattr(import_module(f"sightloom.{module_name}"), function_name)(
        spark, data_path
    )
    return storage.write_table(result, output_path) if output_path else result


JOBS = (
    run_query,
    counts.count_initials,
    ingest.ingest_vector_files,
    clustering.cluster_points,
    regression.train_linear_model,
    regression.fit_lines,
    classification.vote_on_pictures,
    classification.search_tree_grid,
    catalogue.scan_class_folders,
    catalogue.import_pictures,
    catalogue.ingest_class_folders,
    catalogue.export_picture_tree,
    catalogue.decode_pictures,
    features.prepare_pictures,
    photo_training.train_pixel_softmax,
    photo_training.score_pixel_softmax,
    photo_training.train_on_fixed_filters,
    photo_training.train_conv_network,
    photo_training.score_conv_export,
    cache.refresh_cache,
    retrain.retrain,
    retrain.retrain_distorted,
    labelling.label_pictures,
    labelling.answer_class_searches,
    codebooks.train_codebook,
    photos.train_visual_words,
    photos.classify_by_visual_words,
    photos.export_descriptors,
    frames.export_frames,
    frames.detect_frame_keypoints,
    frames.extract_key_frames,
    frames.extract_key_frames_from_pixels,
    frames.annotate_key_frames,
    objects.build_templates,
    objects.detect_objects_from_pixels,
    objects.harvest_descriptors,
    objects.recognise_objects,
    dataset.flatten_captions,
    dataset.build_caption_dataset,
    caption_training.train_caption_model,
    next_word.train_next_word_model,
    inference.evaluate_captions,
    inference.evaluate_newest_checkpoints,
    inference.caption_pictures,
    inference.caption_with_checkpoint,
    replies.answer_tutorial_questions,
    replies.answer_picture_questions,
    replies.answer_gallery_requests,
    uploads.save_uploads,
    monitor.monitor_perplexity,
    selection.track_selections,
    selection.track_selection_changes,
    scoring.score_vectors,
    scoring.label_uploads,
    scoring.classify_uploads,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Required job parameters become positional arguments, the rest options."""
    parser = argparse.ArgumentParser(prog="sightloom")
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    result = args["job"](build_session(), **_build_kwargs(args["job"], args))
    result.show(args["show"])


def _get_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    hints = get_type_hints(target)
    params = inspect.signature(target).parameters
    return [
        (name, hints[name], params[name].default) for name in params if name != "spark"
    ]


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, kind, default in _get_parameters(target):
        if dataclasses.is_dataclass(kind):
            _add_arguments(parser, kind)
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, **_argparse_options(kind))
        else:
            help_text = "default: %(default)s"
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                default=default,
                help=help_text,
                **_argparse_options(kind),
            )


def _argparse_options(kind: Any) -> dict[str, Any]:
    if kind is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(kind) is UnionType:
        return {"type": get_args(kind)[0]}
    if get_origin(kind) in (Sequence, tuple):
        return {"type": get_args(kind)[0], "nargs": "+"}
    return {"type": kind}


def _build_kwargs(target: Callable, args: dict[str, Any]) -> dict[str, Any]:
    return {
        name: (
            kind(**_build_kwargs(kind, args))
            if dataclasses.is_dataclass(kind)
            else args[name]
        )
        for name, kind, _ in _get_parameters(target)
    }


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
