"""Finding benchmark items inside documents by SimHash windows, in built-in functions only.

Each item is indexed by the fingerprints of windows of about its own size, and of the shorter tiles
that an edited or clipped copy still holds. Windows of those sizes slide over the documents, and
meet every indexed fingerprint within the radius through multi-index Hamming blocks (Norouzi, Punjani
and Fleet 2012). Only the stretches of text that this nominates are shuffled, to be compared with
the item shingle by shingle.
"""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    stack,
    transform,
    upper,
    when,
    xxhash64,
)

from tabforge.functions.columns import col
from tabforge.llm.columns import document_key, packed, sanitize_text
from tabforge.llm.verdicts import without
from tabforge.llm.window_fingerprints import (
    WINDOW_SIZES,
    window_fingerprints,
    with_block_keys,
)
from tabforge.operators.frames import union_all
from tabforge.operators.joins import lookup_join
from tabforge.runtime import materialize

# A run of letters, marks and digits, or a single kana or ideograph, since those are not set off by spaces.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\u3040-\u9FFF]]+|[\u3040-\u9FFF]"

# Words by which a verified passage reaches beyond the item on either side, to allow for insertions.
_PASSAGE_MARGIN_WORDS = 4

# Similarities are rounded, so that the order of a sum decides nothing.
_DIGITS = 9

# Documents are probed at every third word, except for stretches too short to be sure of covering a window of five.
_STRIDE, _SMALLEST_STRIDED = 3, 5

# Frequent words bring short windows close by chance, so each bit of radius takes this many words.
_WORDS_PER_BIT = 5

# A shingle that at most so many items hold is always indexed, so that a chance phrase does not cut them into bits.
_MAX_RARE_FREQUENCY = 4


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for the items of a ``benchmark`` table, ignoring case and punctuation.

    A document leaks an item if a nominated, item-sized passage holds at least ``min_similarity`` of
    the item's word shingles. An item with too few words is one shingle. A shingle that n different items
    hold weighs 1 / n², so shared instructions count for next to nothing, and are not indexed. A window
    is nominated within ``radius`` bits, or a fifth of its words if that is less. Tiles are sized to fit
    between the edits that a leak can have, and a verbatim copy is always found.

    No more than about ``index_rows`` fixed-width index entries are broadcast at a time; a larger
    benchmark takes several passes over the documents, with the same result.

    Texts and items of any length are searched whole; null and empty ones match nothing. Items with the
    same words count once and are reported under all their ids. Rows are judged by their own text even if
    their ids are null or repeated, other columns may have any name, and an empty table gives an empty one.
    """

    benchmark: DataFrame
    item_key: str = "item_id"
    item_text: str = "text"
    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    index_rows: int = 2_000_000

    def report(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """One row per input row: the key, ``contaminated``, sorted ``items`` and their best ``similarity`` (else 0)."""
        leaks = self._leaks(documents, key, text).join(
            self._items.select("item", "item_id"), "item"
        )
        items = sort_array(collect_set("item_id")).alias("items")
        found = leaks.groupBy("id", "version").agg(
            items, F.max("similarity").alias("best")
        )
        return lookup_join(
            documents.select(*document_key(key, text)), found, ["id", "version"]
        ).select(
            F.col("id").alias(key),
            F.col("best").isNotNull().alias("contaminated"),
            coalesce("items", array()).alias("items"),
            coalesce("best", lit(0.0)).alias("similarity"),
        )

    def clean(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """The rows that leak no item, with all their columns."""
        leaking = self._leaks(documents, key, text).select("id", "version")
        return without(packed(documents, *document_key(key, text)), leaking).select(
            "row.*"
        )

    @cached_property
    def windows(self) -> DataFrame:
        """The indexed windows: ``item``, ``size``, ``fingerprint``, ``radius`` and the ``stride`` of their probes."""
        fitting = F.filter(
            lit(list(WINDOW_SIZES)),
            lambda size: size + _STRIDE - 1 <= F.col("sure_words"),
        )
        is_strided = F.col("sure_words") >= _SMALLEST_STRIDED + _STRIDE - 1
        own_size = when(is_strided, array_max(fitting)).otherwise(
            least("sure_words", lit(_SMALLEST_STRIDED))
        )
        parts = self._telling_parts().withColumn(
            "sure_words", explode(array(F.size("words"), "intact_words"))
        )
        stride = when(is_strided, _STRIDE).otherwise(1)
        parts = materialize(parts.withColumns({"own_size": own_size, "stride": stride}))

        windows = window_fingerprints(
            parts, parts.agg(collect_set("own_size")).first()[0] or [1], stride=1
        )
        # A tile may begin anywhere. Of item-sized windows at neighbouring words, one lines up with a probe.
        needed = windows.filter(
            "size = own_size AND (sure_words = intact_words OR start % size < stride)"
        )
        radius = expr(f"least(size DIV {_WORDS_PER_BIT}, {self.radius}) AS radius")
        return materialize(
            needed.select(
                "item", "length", "size", "fingerprint", radius, "stride"
            ).distinct()
        )

    def close_windows(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> list[DataFrame]:
        """Per pass, the documents' windows within the radius of one of an ``item``, by ``start`` and ``size``."""
        texts = documents.select(*document_key(key, text), _tokenize(text))
        index = with_block_keys(self.windows, self.radius, "radius").withColumnRenamed(
            "fingerprint", "indexed"
        )
        plan = index.groupBy("stride").agg(collect_set("size"), count("*")).collect()
        found = []
        for stride, sizes, rows in plan or [(1, [1], 1)]:
            probes = with_block_keys(window_fingerprints(texts, sizes, stride))
            passes = math.ceil(rows / self.index_rows)
            for number in range(passes):
                part = index.filter(
                    f"stride = {stride} AND pmod(xxhash64(item, indexed), {passes}) = {number}"
                )
                met = probes.join(broadcast(part.drop("size", "stride")), "block_key")
                found.append(met.filter("bit_count(fingerprint ^ indexed) <= radius"))
        return found

    def _leaks(self, documents: DataFrame, key: str, text: str) -> DataFrame:
        """A row for every stretch that leaks: the document's key, the ``item`` and the best ``similarity`` there."""
        place = ["id", "version", "item", "first"]
        nominated = [
            materialize(_extract_spans(windows))
            for windows in self.close_windows(documents, key, text)
        ]
        stretches = (
            nominated[0] if len(nominated) == 1 else union_all(nominated).distinct()
        )
        shingles = stretches.select(
            *place, "length", posexplode(self._shingles()).alias("start", "shingle")
        )
        shared = lookup_join(shingles, self._shares, ["item", "shingle"]).filter(
            F.col("share").isNotNull()
        )
        return self._best_passages(shared, place).filter(
            F.col("similarity") >= self.min_similarity
        )

    def _best_passages(self, shared: DataFrame, place: list[str]) -> DataFrame:
        """Slide a passage over each ``place``, and keep the highest sum of the shares of its distinct shingles."""
        start, share = F.col("start"), F.col("share")
        # A shingle counts from when the passage takes it in, or loses its previous occurrence, until it is left behind.
        previous = lag(start).over(Window.partitionBy(*place, "shingle").orderBy(start))
        enters = greatest(start + self._span() - _passage_length(), previous + 1)
        changes = stack(lit(2), F.col("enters"), share, start + 1, -share).alias(
            "at", "change"
        )
        steps = (
            shared.repartition(*place)
            .withColumn("enters", enters)
            .select(*place, changes)
        )
        held = steps.withColumn(
            "held", F.sum("change").over(Window.partitionBy(*place).orderBy("at"))
        )
        return held.groupBy(*place).agg(
            F.round(F.max("held"), _DIGITS).alias("similarity")
        )

    @cached_property
    def _items(self) -> DataFrame:
        """Every ``item_id`` that has any ``words``, with their number as ``length`` and their hash as ``item``."""
        items = self.benchmark.select(
            col(self.item_key).alias("item_id"), _tokenize(self.item_text)
        )
        named = items.withColumns(
            {"item": xxhash64("words"), "length": F.size("words")}
        )
        return materialize(named.filter("length > 0").distinct())

    def _item_shingles(self) -> DataFrame:
        items = self._items.drop("item_id").distinct()
        return items.select(
            "item", posexplode(self._shingles()).alias("start", "shingle")
        )

    @cached_property
    def _shares(self) -> DataFrame:
        """Each distinct ``shingle``'s ``share`` of its ``item``'s total weight, and its number of ``holders``."""
        shingles = self._item_shingles().drop("start").distinct()
        holders = shingles.groupBy("shingle").agg(count("*").alias("holders"))
        weight = F.pow("holders", -2)
        share = weight / F.sum(weight).over(Window.partitionBy("item"))
        return materialize(shingles.join(holders, "shingle").withColumn("share", share))

    def _telling_parts(self) -> DataFrame:
        """The ``words`` of each unbroken run of an item's heavier shingles, which is usually the whole item.

        The lighter ones together fall short of a leak. ``intact_words`` is the length that a leak
        keeps in one piece, since every break but the first costs it the shingles that span the break.
        """
        item = Window.partitionBy("item")
        is_light = (F.col("with_lighter") < self.min_similarity - 10**-_DIGITS) & (
            F.col("holders") > _MAX_RARE_FREQUENCY
        )
        summed = self._shares.withColumn(
            "with_lighter", F.sum("share").over(item.orderBy("share"))
        )
        light = F.sum(when(is_light, F.col("share")).otherwise(0.0)).over(item)
        heavy = summed.withColumn(
            "needed", (self.min_similarity - light) / (1 - light)
        ).filter(~is_light)
        placed = heavy.join(self._item_shingles(), ["item", "shingle"])
        numbered = placed.withColumn(
            "run", F.col("start") - row_number().over(item.orderBy("start"))
        )
        runs = numbered.groupBy("item", "needed", "run").agg(
            expr("min(start) AS first"),
            expr("count(*) AS shingles"),
            expr("sum(share) / max(share) AS worth"),
        )
        held = F.col("needed") * F.col("worth")
        lost = (1 - F.col("needed")) * F.col("worth")
        pieces = greatest(
            1 + floor(F.round(lost / max(self.shingle_words - 1, 1), _DIGITS)), lit(2)
        )
        intact = (
            greatest(ceil(F.round(held / pieces, _DIGITS)), lit(1)) + self._span() - 1
        )
        words = F.slice(
            "words",
            F.col("first") + 1,
            (F.col("shingles") + self._span() - 1).cast("int"),
        )
        worded = runs.join(self._items.drop("item_id").distinct(), "item")
        return worded.select(
            "item",
            "length",
            words.alias("words"),
            intact.cast("int").alias("intact_words"),
        )

    def _span(self) -> Column:
        """The words in a shingle of an item of that ``length``."""
        return least("length", lit(self.shingle_words))

    def _shingles(self) -> Column:
        """The shingles of ``words``, in their order."""

        def shingle(start: Column) -> Column:
            words = (
                when(F.col("length") > k, get("words", start + k))
                for k in range(self.shingle_words)
            )
            return concat_ws(" ", *words)

        return transform(
            sequence(lit(0), greatest(F.size("words") - self._span(), lit(0))), shingle
        )


def _passage_length() -> Column:
    return F.col("length") + 2 * _PASSAGE_MARGIN_WORDS


def _extract_spans(windows: DataFrame) -> DataFrame:
    """The distinct stretches around some windows, as ``words`` from word ``first`` on."""
    # Of passage-sized steps, the window's own and its two neighbours cover every passage that holds the window.
    step = _passage_length()
    first = greatest(F.col("start") - F.col("start") % step - step, lit(0))
    stretch = F.slice("words", first + 1, 3 * step)
    return windows.select(
        "id", "version", "item", "length", first.alias("first"), stretch.alias("words")
    ).distinct()


def _tokenize(text: str) -> Column:
    """The case-folded ``words``, from a generator so that the optimiser never repeats the split."""
    return explode(
        array(regexp_extract_all(upper(sanitize_text(text)), lit(_WORD_PATTERN), 0))
    ).alias("words")
