"""Language of texts: known words first, shorter and shorter letter groups for the others.

A language is learned as the frequencies of its words and of the letter groups that its
different words hold. A word that some language knows counts by its frequency in each; an
unseen one by its longest letter groups that are known: of four letters, then three, two, one.
The sums over a text, as likelihoods, give the most likely language and its probability.

Texts that are null, empty or without a letter are ``und`` with score 0, and so is every
text if nothing was learned. Of equally likely languages the first by name is taken.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.files import few_rows_at_once, saved

UNKNOWN = "und"
#: Labelled texts of each language that a model is fitted on, about.
SAMPLE_ROWS = 10_000
#: Entries (words and letter groups) times languages that a model holds at most.
MODEL_CELLS = 400_000
#: Share that an entry has in a language that lacks it.
FLOOR = 1e-6
GROUP = 4
#: Letters of a text that are looked at together; a longer text is cut between words.
PIECE = 1_000_000

LETTERS = re.compile(r"[^\W\d_]+")
LETTER = r"\p{L}"


def words(text: str) -> Iterator[list[str]]:
    """The lower-cased words of a text, some at a time; accents may be marks of their own or not."""
    start = 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and not text[end].isspace() and end < start + 2 * PIECE:
            end += 1
        yield LETTERS.findall(unicodedata.normalize("NFC", text[start:end]).lower())
        start = end


@dataclass
class Model:
    """``frequency`` has the logarithms of shares, a row for each entry and a column for each language.
    Entries are words and, after a line feed, letter groups; word starts and ends count as blanks."""
    languages: list[str]
    entries: dict[str, int]
    frequency: np.ndarray

    def of_unseen(self, word: str) -> np.ndarray:
        marked = f" {word} "
        for size in range(GROUP, 0, -1):
            known = [self.entries[g] for i in range(len(marked) - size + 1) if (g := "\n" + marked[i:i + size]) in self.entries]
            if known:
                return self.frequency[known].mean(axis=0)
        return np.zeros(len(self.languages))


def _count_words(batches):
    for batch in batches:
        found: dict[str, Counter] = {}
        for language, text in zip(*(batch.column(c).to_pylist() for c in ("language", "text"))):
            for some in words(text):
                found.setdefault(language, Counter()).update(some)
        rows = [(language, word, n) for language, counts in found.items() for word, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                         ["language", "word", "n"])


def _letter_groups(counted: DataFrame) -> DataFrame:
    """(kind, entry, language, n): in how many places of a language's different words a group stands."""
    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    places = lambda size: F.slice(F.sequence(F.lit(1), F.length(marked)), 1, F.greatest(F.length(marked) - (size - 1), F.lit(0)))
    sizes = [F.transform(places(size), lambda i: F.struct(F.lit(size).alias("kind"), F.concat(F.lit("\n"), F.substr(marked, i, F.lit(size))).alias("entry")))
             for size in range(1, GROUP + 1)]
    found = counted.select("language", F.explode(F.concat(*sizes)).alias("g"))
    return found.groupBy("g.kind", "g.entry", "language").agg(F.count("*").alias("n"))


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, cells: int = MODEL_CELLS) -> Model:
    """Learn languages from ``labelled`` (text, language); rows that lack either teach nothing.

    Of each language about ``sample_rows`` texts are used, chosen by their hash. The words and letter
    groups with the largest share in any language are kept, as many as fit into ``cells``."""
    labelled = labelled.where("text is not null and language is not null")
    sizes = labelled.groupBy("language").agg(F.count("*").alias("texts"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("texts") < 1_000_000 * sample_rows
    with few_rows_at_once(labelled.sparkSession):
        counted = saved(labelled.join(F.broadcast(sizes), "language").where(chosen).select("language", "text")
                        .mapInArrow(_count_words, "language string, word string, n long")
                        .groupBy("language", "word").agg(F.sum("n").alias("n")), "word-counts")
    languages = sorted(r[0] for r in counted.select("language").distinct().collect())
    entries = (counted.select(F.lit(0).alias("kind"), F.col("word").alias("entry"), "language", "n")
               .unionByName(_letter_groups(counted)))
    totals = entries.groupBy("kind", "language").agg(F.sum("n").alias("total"))
    shares = entries.join(F.broadcast(totals), ["kind", "language"]).withColumn("share", F.col("n") / F.col("total"))
    found = shares.groupBy("entry").agg(F.max("share").alias("most"), F.map_from_entries(F.collect_list(F.struct("language", "share"))).alias("of"))
    kept = (found.orderBy(F.desc("most"), "entry").limit(cells // max(len(languages), 1))
            .select("entry", F.array(*(F.coalesce(F.col("of")[language], F.lit(0.0)) for language in languages)).cast("array<float>").alias("shares"))
            .toArrow())
    frequency = kept["shares"].combine_chunks().flatten().to_numpy().reshape(len(kept), len(languages))
    return Model(languages, {entry: i for i, entry in enumerate(kept["entry"].to_pylist())}, np.log(frequency + np.float32(FLOOR)))


def _predictor(model: Model):
    def predict(batches):
        unseen = lru_cache(maxsize=100_000)(model.of_unseen)

        def likelihood(text: str) -> np.ndarray:
            total = np.zeros(len(model.languages))
            for some in words(text):
                known: Counter = Counter()
                for word, n in Counter(some).items():
                    at = model.entries.get(word)
                    if at is None:
                        total += n * unseen(word)
                    else:
                        known[at] = n
                if known:
                    total += np.fromiter(known.values(), float) @ model.frequency[list(known)]
            return total

        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                if text is None or not model.languages:
                    found.append((UNKNOWN, 0.0))
                    continue
                total = likelihood(text)
                best = int(total.argmax())
                found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             ["row", "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` with its ``lang_pred`` and ``score``."""
    readable = F.when(F.col("text").rlike(LETTER), F.col("text"))
    rows = docs.select(F.struct(*keep).alias("row"), readable.alias("text"))
    with few_rows_at_once(docs.sparkSession):
        found = saved(rows.mapInArrow(_predictor(model), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"), "languages")
    return found.select("row.*", "lang_pred", "score")
