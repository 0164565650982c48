"""Detect benchmark contamination in documents using approximate substring matching.

A *probe* is a sliding window over a benchmark item, with a stride of one character. By the q-gram
lemma, a substring within k edits of a probe of m characters shares at least m - q + 1 - k * q
q-grams with it, and those lie on at most k + 1 adjacent diagonals. The filter slides the window
along overlapping bands of diagonals and keeps the probes that reach this bound, so it has no false
negatives (Rasmussen, Stoye and Myers, 2006). A banded alignment then verifies each candidate.

The items are indexed in blocks of bounded size, and each block is broadcast in turn. Document
texts are never shuffled.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm import arrays
from reviewmart.llm.corpus import doc_id, deduplicate_by_id, text
from reviewmart.llm.tasks import Columns, IntermediateTables, map_blocks

_CHARS_PER_SCAN = 2**17
_HITS_PER_SCAN = 2**21
_BANDS_PER_ALIGNMENT = 2**12
_STARTS_PER_SECTION = 2**10
_SLOTS_PER_GRAM = 16
_SPACE = ord(" ")

_SECTIONS_SCHEMA = "item_id bigint, section string"
_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, probe string, edits int"


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for reporting a match as a leak. Lengths refer to normalized text.

    Attributes:
        probe_chars: Probe length. A shorter item is a single probe.
        min_chars: Minimum item length. Shorter items are skipped as likely common phrases.
        edit_percent: Edits allowed per 100 characters of a probe.
        gram_chars: The q-gram length. Edits in a short probe are capped so that at least q q-grams
            stay intact, since fewer than that can match by chance.
        short_probe_chars: Additional probe length (about 13 words), used if below ``probe_chars``.
            Short probes find shorter quotes, while long probes tolerate more clustered edits.
    """

    probe_chars: int = 100
    min_chars: int = 30
    edit_percent: int = 10
    gram_chars: int = 8
    short_probe_chars: int = 80

    def __post_init__(self) -> None:
        if not 0 < 2 * self.gram_chars <= self.min_chars <= min(self.lengths):
            raise ValueError(
                "min_chars must lie between two q-grams and the length of a probe"
            )

    @property
    def lengths(self) -> set[int]:
        return {min(self.short_probe_chars, self.probe_chars), self.probe_chars}

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a probe of this length."""
        return np.minimum(
            length * self.edit_percent // 100, (length + 1) // self.gram_chars - 2
        )

    def needed(self, length: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-gram hits for a match within the edit budget."""
        return length + 1 - self.gram_chars * (self.budget(length) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
    index_chars: int = 2**21,
) -> DataFrame:
    """Return a (doc_id, item_id, probe, edits) row for each probe found in a document.

    Both sides are normalized: text is lowercased and each run of non-alphanumeric characters is
    collapsed to one space. ``edits`` is the minimum Levenshtein distance between the probe and any
    substring of the text. Null and empty texts and items match nothing. Rows that share an id,
    including a null id, count as one document.

    Args:
        benchmark: Rows of (item_id, text).
        index_chars: Approximate limit on the item characters collected and broadcast at once.
    """
    spark = docs.sparkSession
    tables = IntermediateTables(spark, "leaks")
    items_df = benchmark.select(F.col("item_id").cast("bigint"), text())
    sections_df = map_blocks(
        items_df, partial(_split_into_sections, sensitivity), _SECTIONS_SCHEMA
    ).distinct()
    sections = tables.save(sections_df, chars=F.sum(F.length("section")))
    n_blocks = max(1, math.ceil((sections.metrics["chars"] or 0) / index_chars))
    block_id_col = F.pmod(F.xxhash64("item_id", "section"), F.lit(n_blocks))
    texts_df = docs.select(doc_id(), text())
    match_tables = []
    for block_id in range(n_blocks):
        block = sections.rows.filter(block_id_col == block_id).toArrow()
        index = spark.sparkContext.broadcast(_QGramIndex(block, sensitivity))
        matches_df = map_blocks(
            texts_df, partial(_search_block, index), _MATCHES_SCHEMA
        )
        best_df = matches_df.groupBy("doc_id", "item_id", "probe").agg(
            F.min("edits").alias("edits")
        )
        match_tables.append(tables.save(best_df))
        index.destroy()
    return tables.read_together(match_tables)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one (doc_id, contaminated, n_probes, item_ids, fewest_edits) row per document.

    Full texts are searched with ``find_leaks``; null and empty texts are never flagged. Rows with a
    null id are dropped and the rest are deduplicated by id. Other columns are ignored, and empty
    input produces empty output.
    """
    deduplicated_df = deduplicate_by_id(docs.select(doc_id(), text()))
    leaks_df = find_leaks(deduplicated_df, benchmark, sensitivity)
    leak_stats_df = leaks_df.groupBy("doc_id").agg(
        F.count("*").alias("n_probes"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("fewest_edits"),
    )
    return deduplicated_df.join(leak_stats_df, "doc_id", "left").selectExpr(
        "doc_id",
        "n_probes IS NOT NULL AS contaminated",
        "coalesce(n_probes, 0) AS n_probes",
        "coalesce(item_ids, array()) AS item_ids",
        "fewest_edits",
    )


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that keeps alphanumeric code points and maps the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalnum(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )


def _to_code_points(value: str) -> np.ndarray:
    return np.frombuffer(value.encode("utf-32-le"), np.uint32)


def _normalize_text(value: str) -> np.ndarray:
    code_points = _build_normalization_table().take(_to_code_points(value.lower()))
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    code_points = code_points[keep_mask]
    return (
        code_points[:-1]
        if len(code_points) and code_points[-1] == _SPACE
        else code_points
    )


def _split_into_sections(
    sensitivity: MatchThresholds, block: pa.RecordBatch
) -> Iterator[Columns]:
    """Split items into bounded-size sections that overlap so that every probe fits within one."""
    item_ids, sections = [], []
    overlap = sensitivity.probe_chars - 1
    for item_id, raw_text in zip(
        block["item_id"].to_pylist(), block["text"].to_pylist()
    ):
        normalized = _normalize_text(raw_text).tobytes().decode("utf-32-le")
        if len(normalized) >= sensitivity.min_chars:
            for start in range(
                0, max(len(normalized) - overlap, 1), _STARTS_PER_SECTION
            ):
                item_ids.append(item_id)
                sections.append(
                    normalized[start : start + _STARTS_PER_SECTION + overlap]
                )
    yield {"item_id": item_ids, "section": sections}


class _QGramIndex:
    """Hash index of the q-grams in a block of sections. Collisions only inflate hit counts.

    A candidate is a probe in a band: its ``start`` in ``letters``, its ``length``, and the text
    position ``text_pos`` at which it would start on the band's first diagonal. A *run* is a
    candidate plus a ``count``, and encodes that many consecutive candidates along the band.
    """

    def __init__(self, sections: pa.Table, sensitivity: MatchThresholds) -> None:
        self.item_ids = sections["item_id"].combine_chunks()
        self.sensitivity = sensitivity
        texts = sections["section"].to_pylist()
        self.text = "".join(texts)
        self.sizes = np.array([len(value) for value in texts], np.int64)
        self.letters, self.bounds = _to_code_points(self.text), arrays.sizes_to_offsets(
            self.sizes
        )
        # Any k + 1 adjacent diagonals lie within two adjacent bins, which form a band.
        self.bin_width = max(1, int(sensitivity.budget(sensitivity.probe_chars)))
        # Upper bound on how far a candidate extends from any of its q-grams.
        self.reach = sensitivity.probe_chars + 4 * self.bin_width
        # Longer than any section, so that a band and an offset can be packed into one integer.
        self.span = _STARTS_PER_SECTION + sensitivity.probe_chars
        self.lengths = np.stack(
            [np.minimum(self.sizes, chars) for chars in sensitivity.lengths]
        )
        self.fewest_hits = sensitivity.needed(self.lengths).min(axis=0)

        n_grams = self.sizes - sensitivity.gram_chars + 1
        section = np.arange(len(texts)).repeat(n_grams)
        offset = arrays.concat_ranges(0, n_grams)
        self.slot_bits = min(24, (_SLOTS_PER_GRAM * len(section) + 1).bit_length())
        slots = self._slots(self.letters)[self.bounds[section] + offset]
        order = slots.argsort()
        self.gram_section = section[order]
        self.gram_offset = offset[order]
        self.slot_sizes = np.bincount(slots, minlength=2**self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = arrays.sizes_to_offsets(self.slot_sizes).astype(np.int32)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        hashes = arrays.window_hashes(
            code_points.astype(np.uint64), self.sensitivity.gram_chars
        )
        return (hashes >> (64 - self.slot_bits)).view(np.int64)

    def candidate_runs(
        self, code_points: np.ndarray, begin: int, end: int
    ) -> Iterator[np.ndarray]:
        """Scan a text range and yield the runs of probes with enough q-gram hits in a band."""
        slots = self._slots(code_points[begin : end + self.reach])
        sizes = self.slot_sizes.take(slots)
        if sizes.sum() > _HITS_PER_SCAN and end - begin > self.reach:
            middle = (begin + end) // 2
            yield from self.candidate_runs(code_points, begin, middle)
            yield from self.candidate_runs(code_points, middle, end)
            return
        hit_positions = np.flatnonzero(sizes)
        sizes = sizes[hit_positions]
        gram_indices = arrays.concat_ranges(
            self.slot_starts[slots[hit_positions]], sizes
        )
        offset = self.gram_offset[gram_indices]
        diagonal = (hit_positions + self.span).repeat(sizes) - offset
        n_bins = (len(slots) + self.span) // self.bin_width + 2
        bins = self.gram_section[gram_indices] * n_bins + diagonal // self.bin_width
        keys = np.sort(bins * self.span + offset)
        bin_starts = arrays.run_starts(keys // self.span)
        n_hits = arrays.run_lengths(bin_starts, len(keys))
        bins = keys[bin_starts] // self.span
        n_hits[:-1] += n_hits[1:] * (bins[1:] == bins[:-1] + 1)
        selected = np.flatnonzero(n_hits >= self.fewest_hits[bins // n_bins])
        offset = (
            keys[arrays.concat_ranges(bin_starts[selected], n_hits[selected])]
            % self.span
        )
        hits = np.unique(bins[selected].repeat(n_hits[selected]) * self.span + offset)
        for lengths in self.lengths:
            starts, count = self._slide(hits, hits // (n_bins * self.span), lengths)
            band, offset = np.divmod(starts, self.span)
            section, first_bin = np.divmod(band, n_bins)
            text_pos = first_bin * self.bin_width - self.span + begin + offset
            yield np.stack(
                [self.bounds[section] + offset, lengths[section], text_pos, count]
            )

    def _slide(
        self, hits: np.ndarray, section: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return run starts and counts for sorted hits. Hits and starts encode (band, offset)."""
        length = lengths[section]
        band_start = hits - hits % self.span
        last_hit = np.arange(len(hits)) + self.sensitivity.needed(length) - 1
        # Find the range of probes that contain each hit and enough subsequent hits to qualify.
        min_start = (
            hits.take(last_hit, mode="clip") + self.sensitivity.gram_chars - length
        )
        min_start = np.maximum(min_start, band_start)
        max_start = np.minimum(hits, band_start + self.sizes[section] - length)
        has_enough_hits = (last_hit < len(hits)) & (min_start <= max_start)
        starts, ends = arrays.merge_spans(
            min_start[has_enough_hits], max_start[has_enough_hits] + 1
        )
        # Cap the run length so that the probes in a run share most of their characters.
        max_run_length = max(1, min(self.sensitivity.lengths) // 3)
        n_runs = (ends - starts + max_run_length - 1) // max_run_length
        starts = starts.repeat(n_runs) + max_run_length * arrays.concat_ranges(
            0, n_runs
        )
        return starts, np.minimum(ends.repeat(n_runs) - starts, max_run_length)

    def candidates(self, code_points: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Expand runs into candidates, pruning runs whose shared substring has too many edits."""
        start, length, text_pos, count = runs
        shared_edits = self.least_edits(
            code_points, start + count - 1, length - count + 1, text_pos + count - 1
        )
        start, length, text_pos, count = runs[
            :, shared_edits <= self.sensitivity.budget(length)
        ]
        return np.stack(
            [
                arrays.concat_ranges(start, count),
                length.repeat(count),
                arrays.concat_ranges(text_pos, count),
            ]
        )

    def least_edits(
        self,
        code_points: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
        text_pos: np.ndarray,
    ) -> np.ndarray:
        """Return each candidate's banded substring edit distance, exact up to the edit budget."""
        n_diagonals = 4 * self.bin_width
        offsets = np.arange(self.reach)[:, None]
        window = code_points.take(offsets + (text_pos - self.bin_width), mode="clip")
        edits = np.zeros(len(start), np.int32)
        cost = np.zeros((n_diagonals, len(start)), np.min_scalar_type(self.reach))
        for i in range(length.max()):
            probe_char = self.letters.take(start + i, mode="clip")
            deletion_cost = cost[1:] + 1
            cost += (window[i : i + n_diagonals] != probe_char).view(np.uint8)
            np.minimum(cost[:-1], deletion_cost, out=cost[:-1])
            for n_inserts in (2**power for power in range(self.bin_width.bit_length())):
                np.minimum(
                    cost[n_inserts:],
                    cost[:-n_inserts] + n_inserts,
                    out=cost[n_inserts:],
                )
            is_complete = length == i + 1
            edits[is_complete] = cost.min(axis=0)[is_complete]
        return edits


def _search_block(shared: Broadcast, block: pa.RecordBatch) -> Iterator[Columns]:
    index: _QGramIndex = shared.value
    code_points, bounds = _concat_with_padding(
        block["text"].to_pylist(), 2 * index.reach
    )
    run_batches = (
        runs
        for begin in range(0, len(code_points), _CHARS_PER_SCAN)
        for runs in index.candidate_runs(code_points, begin, begin + _CHARS_PER_SCAN)
    )
    candidates = (index.candidates(code_points, runs) for runs in _rebatch(run_batches))
    for start, length, text_pos in _rebatch(candidates):
        edits = index.least_edits(code_points, start, length, text_pos)
        row = np.searchsorted(bounds, text_pos + index.reach, side="right") - 1
        matches = np.stack([row, start, length, edits])[
            :, edits <= index.sensitivity.budget(length)
        ]
        # Bands overlap, so most probes match more than once. Deduplicate, keeping the fewest edits.
        matches = matches[:, np.lexsort(matches[::-1])]
        row, start, length, edits = matches[:, arrays.run_starts(*matches[:3])]
        yield {
            "doc_id": block["doc_id"].take(row),
            "item_id": index.item_ids.take(
                np.searchsorted(index.bounds, start, side="right") - 1
            ),
            "probe": [
                index.text[pos : pos + n]
                for pos, n in zip(start.tolist(), length.tolist())
            ],
            "edits": edits.astype(np.int32),
        }


def _concat_with_padding(
    values: list[str], pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized texts and their offsets.

    Each text is surrounded by zero padding so that no candidate spans two texts.
    """
    padding = np.zeros(pad_width, np.uint32)
    texts = [np.append(_normalize_text(value), padding) for value in values]
    starts = pad_width + arrays.sizes_to_offsets(
        np.array([len(padded) for padded in texts])
    )
    return np.concatenate([padding, *texts]), starts


def _rebatch(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup the columns of the input arrays into non-empty batches of bounded size."""
    buffer = np.zeros((0, 0), np.int64)
    for chunk in chunks:
        buffer = np.append(buffer, chunk, axis=1) if buffer.size else chunk
        while buffer.shape[1] > _BANDS_PER_ALIGNMENT:
            batch, buffer = np.split(buffer, [_BANDS_PER_ALIGNMENT], axis=1)
            yield batch
    if buffer.size:
        yield buffer
