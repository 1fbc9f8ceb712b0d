"""Declared schemas of the raw input tables and a reader that enforces them.

Jobs never infer schemas: each raw table is read with its declared
``StructType`` so a drifted upstream file fails loudly at the scan instead
of producing silently different types downstream.  Parquet scans keep
column pruning and predicate pushdown; only the columns a job selects are
read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import ship_package

_L, _I, _D, _F, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType(), T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("item_id", _L), ("title", _S), ("category", _S), ("brand", _S),
                        ("list_price", _D), ("url", _S), ("added_at", _TS)),
    "lexicon": _schema(("term", _S), ("score", _D), ("emotion", _S)),
    "purchases": _schema(("purchase_id", _L), ("basket_id", _L), ("user_id", _L), ("item_id", _L),
                         ("quantity", _L), ("unit_price", _D), ("channel", _S),
                         ("purchased_at", _TS), ("ingested_at", _TS)),
    "ratings": _schema(("rating_id", _L), ("user_id", _L), ("item_id", _L), ("rating", _D), ("rated_at", _TS)),
    "content_events": _schema(("event_id", _L), ("user_id", _L), ("item_id", _L), ("event_type", _S),
                              ("session_id", _S), ("event_ts", _TS), ("received_at", _TS)),
    "reviews": _schema(("review_id", _L), ("item_id", _L), ("user_id", _L), ("stars", _L), ("lang", _S),
                       ("title", _S), ("body", _S), ("posted_at", _TS)),
    "tagged_tokens": _schema(("sentence_id", _L), ("pos", _I), ("token", _S), ("pos_tag", _S),
                             ("dep", _S), ("head", _I), ("tag", _S)),
    "screenings": _schema(("screening_id", _L), ("clinic", _S), ("pregnancies", _L), ("glucose", _L),
                          ("blood_pressure", _L), ("skin_thickness", _L), ("insulin", _L), ("bmi", _D),
                          ("pedigree", _D), ("age", _L), ("outcome", _L), ("screened_at", _TS)),
    "sensor_records": _schema(("record_id", _L), ("subject_id", _L), ("activity", _S),
                              ("recorded_at", _TS), ("sample_rate_hz", _L)),
    "sensor_samples": _schema(("record_id", _L), ("channel", _S), ("t", _I), ("value", _F)),
    "detections": _schema(("frame_id", _L), ("camera_id", _S), ("frame_ts", _TS), ("image_width", _L),
                          ("image_height", _L), ("box_id", _I), ("cx", _D), ("cy", _D), ("bw", _D), ("bh", _D),
                          ("objectness", _D), ("class_scores", T.ArrayType(_D))),
    "frame_probs": _schema(("stream_id", _S), ("seq", _L), ("frame_ts", _TS), ("arrived_at", _TS),
                           ("probs", T.ArrayType(_D))),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(_F)), ("label", _I)),
    "benchmark": _schema(("item_id", _L), ("text", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _L), ("toxic", _L)),
    "conversations": _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
    "diagnoses": _schema(("screening_id", _L), ("diagnosed", _L), ("decided_at", _TS)),
    "language_records": _schema(("record_id", _L), ("kind", _S), ("group_id", _L), ("child_id", _L), ("pos", _I), ("name", _S),
                                ("label", _S), ("target", _S), ("stem", _S), ("confidence", _D), ("pos_score", _D), ("neg_score", _D)),
    "visual_records": _schema(("media_id", _L), ("kind", _S), ("group_id", _L), ("pos", _I), ("label", _S), ("taken_at", _TS),
                              ("width", _I), ("height", _I), ("flow_x", T.ArrayType(_F)), ("flow_y", T.ArrayType(_F)),
                              ("descriptor", T.ArrayType(_F))),
    "site_pages": _schema(("page_id", _L), ("url", _S), ("html", _S), ("fetched_at", _TS)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
