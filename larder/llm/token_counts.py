"""Token counts of whole documents, however long, in bounded memory.

A huge document is encoded in overlapping chunks. Tokens near the end of a
chunk may differ from those of the whole text, so neighbouring chunks are
spliced where both agree: at white space inside the overlap that both
encodings left out between two tokens. No token can reach over such a place,
which makes the counts on its two sides independent. If an overlap holds none,
the next chunk starts earlier, and if that doesn't help either, the chunk grows,
in the end to all that is left of the text.

Shorter documents are counted word by word, and a word that occurred lately is
not encoded again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.batches import map_column
from larder.llm.word_encoder import RUN_BYTES, word_encoder

CHUNK = 65_536
OVERLAP = 256


def _gaps(text: str, start: int, end: int, offsets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """White space between tokens of ``text[start:end]``: where it starts, and how many tokens
    come before it."""
    found = []
    for k in range(1, len(offsets)):
        gap = start + offsets[k - 1][1]
        if offsets[k - 1][1] < offsets[k][0] and text[gap].isspace():
            found.append((gap, k))
    return found


def count_long(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text of any length, encoding about ``chunk`` characters at a time."""
    total, start, size = 0, 0, chunk
    while True:
        end = min(start + size, len(text))
        encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
        if end == len(text):
            return total + len(encoded)
        gaps = dict(_gaps(text, start, end, encoded.offsets))
        width = overlap
        while width < end - start:
            # What the next chunk makes of the overlap and a little more.
            low, high = end - width, min(end + overlap, len(text))
            after = tokenizer.encode(text[low:high], add_special_tokens=False)
            common = [gap for gap, _ in _gaps(text, low, high, after.offsets) if gap in gaps]
            if common:
                total += gaps[common[-1]]
                start, size = common[-1], chunk
                break
            width *= 4
        else:
            size *= 4


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``<id_col>, n_bytes, n_tokens`` of every whole text, without special
    tokens around it.

    ``tokenizer_file`` is the content of a tokenizer's JSON file; the tokenizer must
    encode words apart from each other, else a ValueError is raised. A null text
    counts as empty: 0 bytes, 0 tokens. Repeated rows stay.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        encoder = word_encoder(tokenizer_file)

        def compute(column: pa.Array) -> list[pa.Array]:
            texts = pc.fill_null(column, "")
            long = np.flatnonzero(pc.greater(pc.utf8_length(texts), chunk).to_numpy(zero_copy_only=False))
            short = pc.if_else(pc.greater(pc.utf8_length(texts), chunk), "", texts) if len(long) else texts
            counts = pc.list_value_length(encoder.encode(short)).to_numpy().astype(np.int64)
            for row in long:
                counts[row] = count_long(encoder.tokenizer, texts[row].as_py(), chunk)
            return [pa.array(counts)]

        return compute

    text = F.col(text_col)
    chosen = docs.select(
        F.col(id_col), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("_text")
    )
    return map_column(chosen, "_text", make, "n_tokens long", RUN_BYTES)
