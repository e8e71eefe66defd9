"""Quality rules that clean texts line by line before judging them.

A page of good prose may carry menus and notices. So each line is judged first: lines that fail a
rule are removed, and a document is rejected only if too little of it is left, or if the text as
a whole is too short or too repetitive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import run_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Symbols apart from separators, unless they belong to a number as in 5% or $20.
STRAY_SYMBOL = re.compile(r"(?<![0-9])[#*$%&<>](?![0-9])")
#: Letters of scripts that put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")
#: Notices that pages repeat and that are no prose.
BOILERPLATE = re.compile(
    r"all rights reserved|terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|uses cookies"
    r"|enable javascript|click here|read more|sign up|log ?in to|subscribe (?:to|now)|share (?:this|on)"
    r"|lorem ipsum|licensed under|released under the|copyright (?:©|\(c\))|skip to content|back to top",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class Rules:
    """Thresholds. Shares are of a line's words, but for ``most_lost``, which is of a text's.

    A line may have ``allowed_symbols`` however short it is.
    """

    fewest_words: int = 50
    most_repeated: float = 0.5
    most_symbols: float = 0.1
    allowed_symbols: int = 2
    most_shouts: float = 0.1
    most_separators: float = 0.2
    menu_words: int = 4
    boilerplate_words: int = 30
    most_lost: float = 0.5


def line_fault(line: str, rules: Rules = Rules()) -> str | None:
    """The first rule that a line breaks: symbols, punctuation, navigation or boilerplate."""
    words = line.split()
    # Two letters make a word where no spaces do.
    count = len(words) + len(UNSPACED.findall(line)) // 2
    separators = sum(w in ("|", "»", "›", ">", "•", "·", "/") for w in words)
    if separators >= 2 and separators > rules.most_separators * count:
        return "navigation"
    if len(STRAY_SYMBOL.findall(line)) > max(rules.allowed_symbols, rules.most_symbols * count):
        return "symbols"
    if line.count("!!") + line.count("??") > rules.most_shouts * count:
        return "punctuation"
    if count <= rules.boilerplate_words and BOILERPLATE.search(line):
        return "boilerplate"
    if count <= rules.menu_words and not re.search(r"[.!?…:;,\"'”’)\]。！？]\s*$", line):
        return "navigation"  # a few words that end no sentence are a heading or a menu's entry
    return None


def repeated_words(text: str | None, run: int = 3) -> int:
    """Words of a text that lie in a run of ``run`` words found in it twice or more."""
    words = word_hashes(text)
    _, kind, counts = np.unique(run_hashes(words, run), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(counts[kind] > 1)
    for shift in range(run):
        covered[at + shift] = True
    return int(covered.sum())


def judge(text: str | None, rules: Rules = Rules()) -> dict:
    """Statistics, verdict and cleaned text of one document."""
    text = text or ""
    lines = text.split("\n")
    worded = [line for line in lines if line.strip(SPACES)]
    n_words = len(text.encode().split())
    repeated = repeated_words(text)
    failed = n_words < rules.fewest_words or repeated > rules.most_repeated * n_words
    clean = [line for line in lines if not line.strip(SPACES) or line_fault(line, rules) is None]
    left = "\n".join(clean)
    n_lost = n_words - len(left.encode().split())
    return {
        "n_words": n_words,
        "word_chars": len(text) - sum(text.count(c) for c in SPACES),
        "n_symbols": sum(text.count(c) for c in SYMBOLS),
        "n_dup_lines": len(worded) - len(set(worded)),
        "n_repeat_words": repeated,
        "base_failed": failed,
        "n_lost_words": n_lost,
        "kept": not failed and n_lost <= rules.most_lost * n_words,
        "clean_text": left,
    }


def clean_lines(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(doc_id, statistics, verdict, clean_text) for every row of ``docs`` (doc_id, text).

    ``base_failed`` marks texts that are too short or repeat themselves; ``kept`` is false for
    these and for those that lose too many words with their bad lines. A null text has no words
    and fails. Equal rows give equal results; other columns are not read.
    """
    kinds = {"base_failed": pa.bool_(), "kept": pa.bool_(), "clean_text": pa.string()}
    names = list(judge(None))
    arrow = pa.struct([(name, kinds.get(name, pa.int64())) for name in names])
    spark_names = {pa.bool_(): "boolean", pa.string(): "string", pa.int64(): "bigint"}

    @F.arrow_udf(", ".join(f"{field.name} {spark_names[field.type]}" for field in arrow))
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([judge(x.as_py(), rules) for x in texts], arrow)

    return docs.select("doc_id", judged("text").alias("judged")).select("doc_id", "judged.*")
