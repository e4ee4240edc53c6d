"""Token counts without token ids.

Each task counts the pieces of every distinct pre-token once, joins the counts to the
pre-token frequencies of its documents and sums them per document. The join is local to
the task, so frequent words make no hot key and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slipway.llm.word_pieces import WordPieces, shared


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text, without special tokens added.

    Null texts count as empty. Rows are counted one by one, so repeated rows and null ids
    stay as they are, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared(WordPieces, tokenizer_path, False)
        for batch in batches:
            texts = batch.column("text")
            size = pc.binary_length(texts).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(pieces.count(texts))], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
