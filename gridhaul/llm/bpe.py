"""Map-side BPE encoding and decoding of a corpus, without a shuffle.

Each task extracts the distinct words from a few megabytes of text and applies BPE merges to them
as a batch; see `kernels.merges`. Token IDs are stored as one binary value per text, in
little-endian uint32 format, which a data loader can read with ``numpy.frombuffer(ids, "<u4")``.
"""

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from gridhaul.llm.frames import map_slices, select_texts
from gridhaul.llm.kernels.arrays import binary_to_ragged
from gridhaul.llm.kernels.tokenizer import ID_TYPE, Tokenizer


def load_tokenizer(file_name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load a tokenizer vocabulary on the driver, from ``$TOKENIZER_DIR`` by default."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids`` without other columns.

    `round_trip` adds a ``decoded`` column with the text decoded from the token IDs. Null or empty
    text yields no tokens, text is never truncated, and invalid UTF-8 is replaced with U+FFFD.
    Duplicate rows and rows with a null ``doc_id`` are encoded normally.
    """

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(),
        }
        return columns | {"decoded": tokenizer.decode(ids)} if round_trip else columns

    schema = "doc_id long, n_tokens long, ids binary" + ", decoded string" * round_trip
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    return map_slices(texts, encode_batch, schema)


def decode_documents(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. Null ``ids`` yield empty text.

    Special tokens are decoded to their string form, and out-of-vocabulary IDs are skipped.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        text = tokenizer.decode(binary_to_ragged(batch["ids"], ID_TYPE))
        return {"doc_id": batch["doc_id"], "text": text}

    ids_df = encoded_docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return map_slices(ids_df, decode_batch, "doc_id long, text string", ["ids"])
