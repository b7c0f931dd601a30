"""Token counts under a word-piece vocabulary, merging only the words that need it.

Most words of a corpus stand whole in the vocabulary. Before any text is read,
every vocabulary string is encoded alone; those that come out as one token are
proven shortcuts. A text is then cut into pre-tokens, shortcuts count as one, and
only the others go through the merges, once per distinct word and task.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from takeover_watch.llm.documents import whole_text

#: Words whose merged length a task remembers; beyond this many it starts afresh.
REMEMBERED = 500_000

#: The vocabulary's own way to cut a normalised text into pre-tokens.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_WORD_END = "</w>"


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """Vocabulary strings which, encoded alone as one pre-token, give exactly one token."""
    names = [name.removesuffix(_WORD_END) for name in tokenizer.get_vocab() if name.endswith(_WORD_END)]
    return {name for name in names if name and len(tokenizer.model.tokenize(name)) == 1}


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def counter(path: str) -> Callable[[str], int]:
    """A function giving the number of tokens of a text under the vocabulary file ``path``."""
    tokenizer = Tokenizer.from_file(path)
    letters = byte_letters()
    whole = whole_tokens(tokenizer)
    special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)")
    known: dict[str, int] = {}

    def merged(piece: str) -> int:
        written = "".join([letters[b] for b in piece.encode()])
        if len(known) >= REMEMBERED:
            known.clear()
        n = known[piece] = 1 if written in whole else len(tokenizer.model.tokenize(written))
        return n

    def count(text: str) -> int:
        total = len(special.findall(text)) if "<|" in text else 0
        for part in special.split(text) if total else (text,):
            # Lower case is taken letter by letter, so a final sigma is not special.
            plain = unicodedata.normalize("NFC", part)
            plain = plain.lower() if "Σ" not in plain else "".join(map(str.lower, plain))
            for piece in _PIECES.findall(plain):
                total += known.get(piece) or merged(piece)
        return total

    return count


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``vocabulary`` is a local path of the file on the machine that starts the job;
    Spark hands it to the tasks. Special strings inside a text count as one token,
    as the tokenizers library has it by default. Null texts are empty and have no
    tokens; repeated rows are counted each; an empty table gives an empty result.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            count = count or counter(SparkFiles.get(name))
            tokens = pa.array([count(t) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = whole_text(docs)
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(count_batches, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
