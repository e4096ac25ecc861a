"""Licence scan: exact phrases, and short notices found despite a few typing errors.

A notice with at most e edits, cut into e + 1 seeds, keeps at least one seed unharmed. So exact
searches for the seeds find every candidate, and a bounded-error match confirms it and reports
where it stands and how many edits it took.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from visitflow.llm import text

#: Phrases that label a document wherever their words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices searched with errors: words in lower case, joined by single spaces.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license version 2 0": "mpl",
    "all rights reserved": "proprietary",
}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10

_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int32())])
_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN)),
])
_RESULT_SQL = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, first_word: long, last_word: long, edits: int>>"
)

# digits, letters and everything beyond ASCII belong to words; A-Z are lower-cased
_WORDS = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))


class Notice:
    """One notice with its seeds and its bounded-error pattern."""

    def __init__(self, words: str, label: str):
        self.label, self.size = label, len(words)
        self.edits = len(words) // CHARACTERS_PER_EDIT
        cuts = np.linspace(0, len(words), self.edits + 2).astype(int)
        self.seeds = [(int(a), words[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.pattern = regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (re.escape(words).encode(), self.edits))

    def search(self, body: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of every place in a text of words with single spaces around them."""
        starts = set()
        for offset, seed in self.seeds:
            at = body.find(seed)
            while at >= 0:
                starts.add(at - offset)
                at = body.find(seed, at + 1)
        done = 0
        for start in sorted(starts):
            if start + self.size // 2 < done:
                continue  # another seed of the place just found
            low = max(done - 1, start - self.edits - 1, 0)
            if found := self.pattern.search(body, low, start + self.size + self.edits + 1):
                done = found.end()
                yield found.start(), found.end(), sum(found.fuzzy_counts)


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Search every whole text for `phrases` (exactly) and `notices` (with errors).

    Returns one row per document: its number of words, the places of phrases with the first and last
    start (words from 0, null without any), both kinds of labels, a score (1 for an exact phrase or
    notice, less by the share of edited characters, 0 without any) and the span of each notice.
    Null and empty texts have no words. Rows that repeat or share an id are searched each by itself.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = [(f" {phrase} ".encode(), label) for phrase, label in phrases.items()]
        fuzzy = [Notice(words, label) for words, label in notices.items()]
        for batch in batches:
            for part in text.slices(batch):
                rows = []
                for doc_id, whole in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(), strict=True):
                    words = (whole or b"").translate(_WORDS).split()
                    body = b" %s " % b" ".join(words)
                    starts, base, spans, score = [], set(), [], 0.0
                    gaps = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)  # word i starts after gap i
                    for phrase, label in exact:
                        at = body.find(phrase)
                        while at >= 0:
                            starts.append(at)
                            base.add(label)
                            at = body.find(phrase, at + 1)
                    starts = np.searchsorted(gaps, starts).tolist()
                    for notice in fuzzy:
                        for start, end, edits in notice.search(body):
                            first, last = (np.searchsorted(gaps, (start, end)) - 1).tolist()
                            spans.append({"label": notice.label, "first_word": first, "last_word": last, "edits": edits})
                            score = max(score, 1 - edits / notice.size)
                    rows.append({
                        "doc_id": doc_id, "n_words": len(words), "n_base": len(starts),
                        "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {s["label"] for s in spans})),
                        "score": 1.0 if base else score, "spans": spans,
                    })
                yield pa.RecordBatch.from_pylist(rows, _RESULT)

    return docs.select("doc_id", "text").mapInArrow(search, _RESULT_SQL)


def document_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all documents for licence phrases and notices."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
