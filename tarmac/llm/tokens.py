"""Exact token counts under a SentencePiece BPE vocabulary."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside the vocabulary
TOKEN_LIMIT = 4096
CACHED_WORDS = 1_000_000


def whole_token_words(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """Vocabulary strings that the model itself encodes as one token.

    A listed string is no proof: merges may never reach it, so each is
    encoded once.  Also checks that no entry has a space after another
    character, which is why words can be counted apart.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary holds entries that reach across words")
    words = [piece[1:] for piece in pieces if piece.startswith(SPACE) and len(piece) > 1]
    return {word: 1 for word, tokens in zip(words, model.encode(words), strict=True) if len(tokens) == 1} | {"": 1}


def split_words(text: str) -> list[str]:
    """Split before every run of spaces; the run but for its first space stays
    with the word that follows it."""
    if "  " not in text and SPACE not in text and not text.startswith(" "):
        return text.split(" ")
    text = SPACE + text.replace(" ", SPACE)
    return [part[1:] for part in re.findall(f"{SPACE}+[^{SPACE}]*", text)]


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each text's tokens, without begin, end or other added tokens.

    Words that are one token are counted by lookup; only the others are
    merged, each distinct one once per task while it stays cached.  The
    model is read by the driver and sent with the tasks (its size doesn't
    depend on the data).

    Null and empty texts have no tokens.  Repeated rows are each counted;
    other columns are ignored; an empty table gives no rows.
    """
    with open(model_file, "rb") as file:
        data = file.read()
    known = whole_token_words(sentencepiece.SentencePieceProcessor(model_proto=data))

    def count(batches):
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        sizes = dict(known)
        for batch in batches:
            counts = []
            for text in batch.column(1):
                words = split_words(text.as_py()) if text.is_valid and len(text.as_py()) else []
                new = list({word for word in words if word not in sizes})
                if new:
                    if len(sizes) > CACHED_WORDS:
                        sizes = dict(known)
                        new = list({word for word in words if word not in sizes})
                    sizes.update(zip(new, map(len, model.encode(new, num_threads=1)), strict=True))
                counts.append(sum(map(sizes.__getitem__, words)))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), batch.column(2)], names=["doc_id", "n_tokens", "n_bytes"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).cast("long"), text_col, size.alias("n_bytes")).mapInArrow(count, "doc_id long, n_tokens long, n_bytes long")


def document_tokens(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the context."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), model_file)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
