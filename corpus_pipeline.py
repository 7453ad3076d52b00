"""From raw documents to packed training sequences.

Stages run in order; each reads what the one before it wrote:

1. languages: documents without a recognisable language go;
2. near duplicates: one document of each group stays;
3. personal data: replaced by pseudonyms of the same format;
4. mixture: documents are repeated or thinned to their source's share;
5. packing: documents are cut into pieces of tokens and placed in training sequences.

A row of the result is one piece: its token ids, its sequence and its place there.
Null, empty and blank texts have no language and go with the first stage; no
documents give no pieces. Of repeated rows one stays. Columns besides those of
``documents`` pass through all stages but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from slaterank.llm.language import keep_identified
from slaterank.llm.mixing import mixed_documents
from slaterank.llm.packing import RANKS_FILE, pack_documents
from slaterank.llm.pseudonyms import hide_personal_data, pseudonym_key
from slaterank.llm.shingles import distinct_documents
from slaterank.llm.storage import Stored, read_corpus


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return distinct_documents(docs)


def hide_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return hide_personal_data(docs, pseudonym_key(spark))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), keep_ids=True)


STAGES = [
    ("languages", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_people),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``."""
    stored = Stored(spark, "pipeline")
    docs = read_corpus(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored.write(stage(spark, docs, folder))
    return docs
