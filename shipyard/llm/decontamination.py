"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names (up to three capitalised words in a row) and units
after a number turn into typed placeholders, all other words lose case and outer punctuation.
Documents meet the benchmark on hashed windows of template tokens; windows with few words proper
must agree word by word.  The slots must be consistent: one value of the question stands for one
value of the document and the other way round.  Windows that disagree are left out, and the rest must
cover half of the question, close together in the document.  A question shorter than a window must
be matched whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.filters import bit_table, may_hold
from shipyard.llm.staging import staged
from shipyard.llm.words import BYTE, LOWER, SMALL_PART, Words, parts, run_hashes

#: Template tokens of a window, and how many of them must be words proper.
WINDOW, LEAST_LITERAL = 8, 5
#: Most words of a name.
NAME_WORDS = 3
#: Share of a question's tokens that consistent windows must cover, and by how many tokens these may be out of step.
COVER, BAND = 0.5, 16

UNITS = """
mm cm m km inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs pound pounds
ounce ounces ton tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours
day days week weeks month months year years percent % dollar dollars cent cents euro euros meter meters metre metres
kilometer kilometers kilometre kilometres centimeter centimeters degree degrees kmh mph volt volts watt watts
""".split()

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
#: Bytes that stay at the ends of a word: letters, digits, the percent sign and all beyond ASCII.
_CORE = np.zeros(256, bool)
_CORE[[*range(48, 58), *range(65, 91), *range(97, 123), 37, *range(128, 256)]] = True


@dataclass
class _Templates:
    """Texts as template tokens: ``first[i]:first[i + 1]`` are those of text i."""

    symbol: np.ndarray  # what a token looks like in a template
    value: np.ndarray  # the hash of a slot's value, 0 for words proper
    vague: np.ndarray  # slots, but for capitalised words that begin a sentence: these may be words proper
    word: np.ndarray  # the word that a token begins with; one entry more ends the last
    first: np.ndarray
    plain: np.ndarray  # the hash of every word

    @classmethod
    def of(cls, texts: pa.Array) -> _Templates:
        words = Words.of(texts)
        data, starts, ends, n = words.data, words.starts, words.ends, len(words.starts)
        core = np.r_[np.flatnonzero(_CORE[data]), 0]
        i, j = np.searchsorted(core[:-1], starts), np.searchsorted(core[:-1], ends)
        lo, hi = np.where(j > i, core[i], starts), np.where(j > i, core[j - 1] + 1, ends)
        plain = run_hashes(BYTE[LOWER[data]], lo, hi)
        digits = np.r_[0, np.cumsum(_DIGIT[data])]
        number = digits[hi] > digits[lo]
        name = _UPPER[data[lo]] & ~number
        opens = np.zeros(n + 1, bool)
        opens[words.first] = True
        unit = np.r_[False, number[:-1]][:n] & ~opens[:-1] & np.isin(plain, _UNIT_HASHES) & ~name
        # Two or three names in a row are one name; longer rows are headings and the like.
        goes_on = name & np.r_[False, name[:-1]][:n] & ~opens[:-1]
        head = np.flatnonzero(~goes_on)
        size = np.diff(np.r_[head, n])
        joined = np.repeat((size <= NAME_WORDS), size) & goes_on
        token = np.r_[np.flatnonzero(~joined), n]
        begin = token[:-1]
        slot = (number | name | unit)[begin]
        value = np.where(slot, run_hashes(plain, begin, token[1:]), np.uint64(0))
        starts_sentence = opens[:-1] | np.r_[False, np.isin(data[ends - 1], np.frombuffer(b".!?:", np.uint8))[:-1]][:n]
        symbol = np.select([number[begin], unit[begin], name[begin]], [NUMBER, UNIT, NAME], plain[begin])
        return cls(symbol, value, slot & ~(name & starts_sentence)[begin], token, np.searchsorted(begin, words.first), plain)


def _hash_of(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return run_hashes(BYTE[data], np.array([0]), np.array([len(data)]))[0]


_UNIT_HASHES = np.array([_hash_of(u) for u in UNITS])


def template_windows(texts: DataFrame, key: str, table: np.ndarray | None = None, lengths: list[int] | None = None) -> DataFrame:
    """(key, window, at, width, span, n_tokens, slots) of every window of each text that ``table`` may hold.

    A window has ``WINDOW`` template tokens or, word by word, as many words; ``at`` and ``width`` say
    which tokens it covers.  A benchmark, which is read without ``lengths``, has every window in both forms,
    and each text that is shorter than a window whole.  Documents have windows word by word only where
    a template would have too few words proper, and all windows of the given shorter ``lengths``.
    ``slots`` has the value hashes by position; it is empty for windows word by word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, limit=SMALL_PART):
            t = _Templates.of(part.column("text"))
            n_words, token = len(t.plain), np.repeat(np.arange(len(t.symbol)), np.diff(t.word))
            slots = np.r_[0, np.cumsum(t.vague)]
            slot_words = np.r_[0, np.cumsum(t.vague[token])]
            begin, end = _spans(t.first, lengths)
            proper = (end - begin) - (slots[end] - slots[begin]) >= np.minimum(LEAST_LITERAL, end - begin)
            window = run_hashes(t.symbol, begin, end)
            # The same word by word, over the words of each text.
            start, stop = _spans(t.word[t.first], lengths)
            needed = (stop - start < WINDOW) | (lengths is None)
            needed |= (stop - start) - (slot_words[stop] - slot_words[start]) < LEAST_LITERAL
            window = np.r_[window, run_hashes(t.plain, start, stop)]
            span, keep = np.r_[end - begin, stop - start], np.r_[proper, needed]
            if n_words:
                begin, end = np.r_[begin, token[np.minimum(start, n_words - 1)]], np.r_[end, token[stop - 1] + 1]
            by_word = np.arange(len(window)) >= len(proper)
            if table is not None:
                keep &= may_hold(table, window)
            begin, end, window, span, by_word = begin[keep], end[keep], window[keep], span[keep], by_word[keep]
            text = np.searchsorted(t.first, begin, "right") - 1
            values = t.value.view(np.int64)
            lists = [values[a:a] if w else values[a:b] for a, b, w in zip(begin, end, by_word)]
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(text)), pa.array(window.view(np.int64)), pa.array(begin - t.first[text]), pa.array(end - begin),
                 pa.array(span), pa.array(np.diff(t.first)[text]), pa.array(lists, pa.list_(pa.int64()))],
                [key, "window", "at", "width", "span", "n_tokens", "slots"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(
        run, f"{key} long, window long, at long, width long, span long, n_tokens long, slots array<long>")


def _spans(first: np.ndarray, lengths: list[int] | None) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of all full windows of texts that begin at ``first``, and of the shorter ones: see ``template_windows``."""
    size = np.diff(first)
    room = np.repeat(first[1:], size) - np.arange(first[0], first[-1])
    begins, widths = [np.flatnonzero(room >= WINDOW)], [WINDOW]
    if lengths is None:
        short = (size > 0) & (size < WINDOW)
        begins.append(first[:-1][short])
        widths.append(size[short])
    else:
        begins += [np.flatnonzero(room >= n) for n in lengths]
        widths += lengths
    begin = np.concatenate(begins).astype(np.int64)
    return begin, begin + np.concatenate([np.broadcast_to(w, len(b)) for w, b in zip(widths, begins)]).astype(np.int64)


def _consistent(windows: list[dict]) -> tuple[int, bool]:
    """How many tokens of the question the windows cover whose slots agree, and whether slot values differ there.

    A question's value stands for the document's value that it meets at most of its places, and the
    other way round.  Only the windows that say otherwise are left out.
    """
    pairs = [[(q, d) for q, d in zip(w["question"], w["document"]) if q] for w in windows]
    met = {(w["places"][0] + k, q, d) for w in windows for k, (q, d) in enumerate(zip(w["question"], w["document"])) if q}
    together, there, back = Counter((q, d) for _, q, d in met), Counter(q for _, q, _ in met), Counter(d for _, _, d in met)
    agreed = {(q, d) for (q, d), n in together.items() if 2 * n > max(there[q], back[d])}
    covered, differs = set(), False
    for window, own in zip(windows, pairs):
        if agreed.issuperset(own):
            covered.update(k for place in window["places"] for k in range(place, place + window["width"]))
            differs |= any(q != d for q, d in own)
    return len(covered), differs


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_consistent(windows) for windows in batch.column("windows").to_pylist()]
        covered = np.array([n for n, _ in found]) / batch.column("q_tokens").to_numpy() if found else np.zeros(0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(covered, pa.float64()), pa.array([d for _, d in found], pa.bool_())],
            ["doc_id", "item_id", "covered", "reparameterised"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, covered, reparameterised): the questions that each document holds.

    ``covered`` is the share of the question's tokens in consistent windows that stand close together
    in the document, at least ``COVER``; ``reparameterised`` tells if slot values differ there.
    Equal questions count once, under their least item_id.  Texts without words, and rows without
    an id, match nothing; documents with equal ids are taken as one.
    """
    items = benchmark.where("item_id is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    known = staged(template_windows(items, "item_id"), "benchmark-windows")
    table = bit_table(known.select("window"))
    # A window that a question repeats is met once and counts at all its places.
    places = known.groupBy("window", "item_id").agg(
        F.array_sort(F.collect_set("at")).alias("places"), F.min(F.struct("at", "width", "n_tokens", "slots")).alias("q")).select(
        "window", "item_id", "places", F.col("q.width").alias("width"), F.col("q.n_tokens").alias("q_tokens"), F.col("q.slots").alias("question"))
    lengths = [r.span for r in known.where(F.col("span") < WINDOW).select("span").distinct().collect()]
    hits = template_windows(docs.where("doc_id is not null"), "doc_id", table, lengths).drop("width").join(places, "window")
    # Shifts that differ by inserted or left-out words fall into a common band; bands overlap by half.
    band = F.floor((F.col("at") - F.col("places")[0]) / BAND)
    window = F.struct("places", "width", "question", F.col("slots").alias("document"))
    near = hits.select("doc_id", "item_id", "q_tokens", F.explode(F.array(band, band + 1)).alias("band"), window.alias("w")).groupBy(
        "doc_id", "item_id", "q_tokens", "band").agg(F.collect_set("w").alias("windows"))
    most = F.aggregate("windows", F.lit(0).cast("long"), lambda n, w: n + F.size(w["places"]) * w["width"])
    scored = near.where(most >= F.col("q_tokens") * COVER).drop("band").mapInArrow(
        _scored, "doc_id long, item_id long, covered double, reparameterised boolean")
    best = scored.where(F.col("covered") >= COVER).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("covered", (~F.col("reparameterised")).alias("same"))).alias("b"))
    return best.select("doc_id", "item_id", F.col("b.covered").alias("covered"), (~F.col("b.same")).alias("reparameterised"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question and how it matches."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
