"""Near-duplicate texts: a self-join on the Jaccard similarity of word n-grams.

Two sets whose similarity is at least the threshold differ in few elements for
their size. PartEnum turns that into equality. Sets of similar size form a
band. All possible elements are dealt over groups of parts; as the differences
are few, some group has few parts that differ, and the elements in its other
parts are the same in both sets. A signature is the hash of the elements in
one choice of parts, and all choices are enumerated, so two similar sets always
share a signature.

Signatures that cover few elements are shared by chance. Some more groups than
necessary are made, so that each set can leave out the signatures that cover
the fewest elements and still keep one in common with every similar set.

A set whose first elements, in one order for all, hardly occur anywhere else has
no partner and is ruled out first. Sets that share signatures are then compared
exactly: small groups in one task each, large ones by what sets them apart from
what is usual in their group (see :func:`link_large_groups`), so that the work
grows with the group and not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.llm.words import BASE, mixed, shingle_set, span_hashes
from cinetally.operators.components import connected_components
from cinetally.sources.tables import stored_copy

# Most elements and most sets of a group that one task compares.
TASK_ELEMENTS = 1 << 18
TASK_SETS = 1024


def most_differences(size: int, other: int, percent: int) -> int:
    """The most elements in which sets of these sizes can differ and still be similar enough."""
    return (100 - percent) * (size + other) // (100 + percent)


def largest_partner(size: int, percent: int) -> int:
    return 100 * size // percent


def first_elements(size: int, percent: int) -> tuple[int, int]:
    """How many of a set's first elements to look up, and how many of them any similar set has among its own.

    A similar set has at least ``c = percent * size / 100`` of the elements, so
    of the first ``size - c + n`` at least ``n`` are shared. The same holds for
    the other set with its own ``n``; the first shared elements are the same for
    both, so as many as the smaller ``n`` are among the first of both. ``n`` is a
    tenth of a set's size.
    """
    if most_differences(size, largest_partner(size, percent), percent) == 0:  # only equal sets are similar
        return 0, 1
    common = -(-percent * size // 100)
    return size - common + max(1, size // 10), max(1, common // 10)


def band_tops(limit: int) -> list[int]:
    """Largest sizes of ascending bands up to ``limit``, each about 1.4 times the last."""
    tops = [4]
    while tops[-1] < limit:
        tops.append(tops[-1] + max(1, 2 * tops[-1] // 5))
    return tops


def band_signatures(elements: np.ndarray, band: int, top: int, percent: int) -> np.ndarray:
    """The signatures of a set in the band of sizes up to ``top``."""
    k = most_differences(top, top, percent)
    if k <= 4:  # one group, all choices of two parts
        groups, spare, parts = 1, 0, k + 2
        choices = list(combinations(range(parts), 2))
    else:  # pairs of parts in groups of three: all groups but k // 2 have at most one that differs
        spare = k // 10
        groups, parts = k // 2 + 1 + spare, 3
        choices = [(0, 1), (0, 2), (1, 2)]
    hashes = mixed(elements + np.uint64((band + 1) * BASE % 2**64))
    part = ((hashes >> np.uint64(32)) % np.uint64(groups * parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    sums = np.zeros(len(elements) + 1, np.uint64)
    np.cumsum(hashes[order], out=sums[1:])
    limits = np.searchsorted(part[order], np.arange(groups * parts + 1))
    contents = (sums[limits[1:]] - sums[limits[:-1]]).reshape(groups, parts)
    sizes = np.diff(limits).reshape(groups, parts)
    signatures, covered = [], []
    for number, (one, other) in enumerate(choices):
        place = (np.arange(groups) * len(choices) + number).astype(np.uint64) * np.uint64(BASE)
        signatures.append(mixed(mixed(contents[:, one] + contents[:, other] + np.uint64(band)) + place))
        covered.append(sizes[:, one] + sizes[:, other])
    signatures, covered = np.concatenate(signatures), np.concatenate(covered)
    return signatures[np.lexsort((signatures, covered))][spare:]


def set_signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """All signatures of a set: for its own band and for that of its largest possible partner."""
    size = len(elements)
    largest = largest_partner(size, percent)
    tops = band_tops(largest)
    bands = sorted({int(np.searchsorted(tops, size)), int(np.searchsorted(tops, largest))})
    return np.concatenate([band_signatures(elements, band, tops[band], percent) for band in bands])


def linked_groups(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every set to all it is linked with, directly or through others here.

    ``sets`` has the elements that set each apart from some common set (or all
    of its elements), ``sizes`` their full sizes. Each link is a pair of an id and
    the least id that it reaches. Shared elements are counted as a matrix product
    over those that occur more than once.
    """
    apart = np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), apart)
    order = np.argsort(elements, kind="stable")
    elements, rows = elements[order], rows[order]
    number = np.cumsum(np.append(False, elements[1:] != elements[:-1])) if len(elements) else rows
    common = np.bincount(number)[number] > 1 if len(elements) else rows == 0
    rows, number = rows[common], number[common]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    if len(rows):
        number = np.cumsum(np.append(0, number[1:] != number[:-1]))
        width = max(1, (1 << 22) // len(sets))
        for start in range(0, number[-1] + 1, width):
            begin, end = np.searchsorted(number, [start, start + width])
            matrix = np.zeros((len(sets), width), np.float32)
            matrix[rows[begin:end], number[begin:end] - start] = 1
            shared += matrix @ matrix.T
    differences = apart[:, None] + apart - 2 * shared.astype(np.int64)
    linked = (100 + percent) * differences <= (100 - percent) * (sizes[:, None] + sizes)
    place = np.argsort(np.argsort(ids))
    reached = np.arange(len(ids))[place]
    while True:
        least = np.where(linked, reached, len(ids)).min(axis=1)
        least = np.minimum(least, reached)
        if (least == reached).all():
            break
        reached = least
    ordered = np.sort(ids)
    return [(int(i), int(ordered[r])) for i, r in zip(ids, reached) if i != ordered[r]]


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The group of near-duplicates that every text belongs to.

    A text's set has its distinct shingles of ``size`` words with A-Z
    lower-cased, or its whole word sequence if it has fewer words. Two texts
    are linked if their sets' intersection has at least ``percent`` percent of
    the elements of their union (at least 50).

    Returns per row ``id_column``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over links. A text without words, or NULL,
    has no shingles and is linked with nothing. Ids must be whole numbers,
    distinct and not NULL; rows that repeat an id form one group only if their
    texts are linked. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and hash of every set, its first elements, and how many of them a partner has."""
        for batch in batches:
            sizes, keys, needed, first = [], [], [], [np.zeros(0, np.uint64)]
            for text in batch.column(1):
                elements = shingle_set(text.as_py(), size)
                n = len(elements)
                looked_up, shared = first_elements(n, percent)
                sizes.append(n)
                keys.append(span_hashes(elements, np.array([0]), np.array([n])).view(np.int64)[0] if n else 0)
                needed.append(shared)
                first.append(elements[:looked_up])
            ends = np.cumsum([len(f) for f in first]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int32()), pa.array(keys, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(first).view(np.int64))), pa.array(needed, pa.int32()),
                ],
                ["id", "n", "set_hash", "first", "shared"],
            )

    sets = stored_copy(
        docs.mapInArrow(summarize, "id long, n int, set_hash long, first array<bigint>, shared int"), "sets"
    )
    # Equal sets form a class, for which its smallest id stands.
    classes = stored_copy(
        sets.where("n > 0").groupBy("set_hash", "n").agg(F.min("id").alias("id")), "set-classes"
    )
    links = _similar_classes(docs, sets, classes, size, percent)
    groups = connected_components(links)
    grouped = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "set_hash", "n", F.coalesce("component", "id").alias("component_id")
    )
    return (
        sets.select("id", "n", "set_hash").join(stored_copy(grouped, "grouped-classes"), ["set_hash", "n"], "left")
        .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )


def _similar_classes(docs: DataFrame, sets: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes of equal sets that connect all similar ones."""
    first = sets.select("id", "set_hash", "shared", F.explode("first").alias("element"))
    elsewhere = first.groupBy("element").agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high"))
    elsewhere = stored_copy(elsewhere.where("low < high").select("element"), "shared-elements")
    partnered = (
        first.join(elsewhere, "element").groupBy("id")
        .agg(F.count("*").alias("found"), F.first("shared").alias("shared")).where("found >= shared")
    )
    wanted = stored_copy(classes.join(partnered.select("id"), "id", "left_semi").select("id"), "partnered-classes")

    def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = pa.array([shingle_set(text.as_py(), size).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), elements], ["id", "elements"])

    full = stored_copy(docs.join(wanted, "id").select("id", "text").mapInArrow(elements_of, "id long, elements binary"), "full-sets")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = [set_signatures(np.frombuffer(e.as_py(), np.uint64), percent).view(np.int64) for e in batch.column(1)]
            if signed:
                owners = batch.column(0).take(pa.array(np.repeat(np.arange(len(signed)), [len(s) for s in signed])))
                yield pa.RecordBatch.from_arrays([owners, pa.array(np.concatenate(signed))], ["id", "signature"])

    signed = stored_copy(full.mapInArrow(sign, "id long, signature long"), "signatures")
    # All that share a signature meet at the smallest id among them.
    meeting = signed.groupBy("signature").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    meeting = stored_copy(meeting.select("signature", "hub"), "meeting-points")
    members = stored_copy(signed.join(meeting, "signature").select("hub", "id").distinct(), "members")
    # A hub has often met a smaller one. If all of its group are there too, the group is not needed.
    above = members.groupBy("id").agg(F.min("hub").alias("above")).where("above < id").withColumnRenamed("id", "hub")
    there = members.select(F.col("hub").alias("above"), "id", F.lit(1).alias("met"))
    needed = members.join(above, "hub").join(there, ["above", "id"], "left").groupBy("hub").agg((F.count("met") == F.count("*")).alias("covered"))
    members = stored_copy(members.join(needed.where("covered").select("hub"), "hub", "left_anti"), "needed-members")

    # Sets that share a signature are of similar size, so the hub's tells how many elements its group has.
    sizes = full.select(F.col("id").alias("hub"), (F.octet_length("elements") / 8).alias("size"))
    groups = members.groupBy("hub").agg(F.count("*").alias("sets")).join(sizes, "hub")
    small, large = _by_size(
        members.withColumnRenamed("hub", "group"), groups.select(F.col("hub").alias("group"), "sets", (F.col("sets") * F.col("size")).alias("elements"))
    )
    full = full.withColumn("size", (F.octet_length("elements") / 8).cast("int"))
    large = large.join(full, "id").select("group", "id", "size", "elements").mapInArrow(_as_arrays, "group long, id long, size int, elements array<bigint>")
    found = link_large_groups(stored_copy(large, "large-groups"), percent)
    return _compare_each(small.join(full, "id"), percent).unionAll(found).distinct()


def _as_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        elements = pa.array([np.frombuffer(e.as_py(), np.int64) for e in batch["elements"]], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch["group"], batch["id"], batch["size"], elements], ["group", "id", "size", "elements"])


def _by_size(sets: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``sets`` of groups that one task can compare, and those of larger groups; ``groups`` counts their sets and elements."""
    large = (F.col("elements") > TASK_ELEMENTS) | (F.col("sets") > TASK_SETS)
    groups = stored_copy(groups.select("group", large.alias("large")), "groups")
    return sets.join(groups.where("NOT large").select("group"), "group"), sets.join(groups.where("large").select("group"), "group")


def _compare_each(sets: DataFrame, percent: int) -> DataFrame:
    """Links from comparing all sets of every group; ``elements`` as bytes or whole numbers."""

    def compare(group: pa.Table) -> pa.Table:
        elements = [np.frombuffer(e.as_buffer(), np.int64) if e.type == pa.binary() else e.values.to_numpy() for e in group["elements"]]
        found = np.array(linked_groups(group["id"].to_numpy(), group["size"].to_numpy().astype(np.int64), elements, percent), np.int64)
        return pa.table(dict(zip(("id", "least"), found.reshape(-1, 2).T)))

    return sets.select("group", "id", "size", "elements").groupBy("group").applyInArrow(compare, "id long, least long")


def link_large_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets within groups of any size; never compares all pairs of a large one.

    ``sets`` has ``group``, ``id``, ``size`` and ``elements``. Each set is reduced
    to its differences: the elements that only it or only the usual set of its
    group has, which holds what more than half of the group's sets have. Two sets
    without a common difference differ in all differences of both. If they are
    similar all the same, each is also similar to the set for which
    ``(100 + percent) * differences - (100 - percent) * size`` is least. So every
    set is compared with that one.

    All other similar sets have a difference in common. The sets with the same
    difference form a new group, of at most half the size. As similar sets differ
    in few elements, those that no other set of the group has use up most of what
    is allowed; the first common one, rare ones first, is then among the next few
    of both, and only these form groups. Groups of equal members are kept once,
    and those whose sets are all connected already are left out.
    """
    found = []
    while not sets.isEmpty():
        members = sets.groupBy("group").agg(F.count("*").alias("sets"))
        usual = (
            sets.select("group", F.explode("elements").alias("element")).groupBy("group", "element").count()
            .join(members, "group").where("2 * count > sets").groupBy("group").agg(F.collect_list("element").alias("usual"))
        )
        apart = sets.join(usual, "group", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
        apart = stored_copy(apart.withColumn("elements", _differences("elements", "usual")).drop("usual"), "differences")
        weight = (100 + percent) * F.size("elements") - (100 - percent) * F.col("size")
        nearest = apart.groupBy("group").agg(F.min_by(F.struct("id", "size", "elements"), F.struct(weight, "id")).alias("nearest"))
        fits = (100 + percent) * F.size(_differences("elements", "nearest.elements")) <= (100 - percent) * (F.col("size") + F.col("nearest.size"))
        compared = stored_copy(
            apart.join(nearest, "group").select("group", "id", "size", "elements", F.col("nearest.id").alias("nearest"), fits.alias("linked")),
            "compared",
        )
        found.append(compared.where("linked AND id <> nearest").select("id", F.col("nearest").alias("least")))

        most = F.floor((100 - percent) * (F.col("size") + F.floor(100 * F.col("size") / percent)) / (100 + percent)).cast("int")
        each = compared.select("group", "id", "linked", F.size("elements").alias("apart"), most.alias("most"), F.explode("elements").alias("element"))
        shared = each.groupBy("group", "element").agg(F.count("*").alias("sets")).where("sets > 1")
        rare_first = F.sort_array(F.collect_list(F.struct("sets", "element"))).alias("shared")
        few = (
            each.join(shared, ["group", "element"]).groupBy("group", "id", "linked", "apart", "most").agg(rare_first)
            .withColumn("alone", F.col("apart") - F.size("shared")).where("alone <= most")
        )
        sharing = stored_copy(
            few.select("group", "id", "linked", "alone", "most", F.explode(F.expr("slice(shared.element, 1, most - alone + 1)")).alias("element")),
            "common-differences",
        )
        # What two sets have alone adds up, so a set leaves a group in which all have too much for it.
        least = sharing.groupBy("group", "element").agg(F.min("alone").alias("least"))
        sharing = sharing.join(least, ["group", "element"]).where("alone + least <= most").drop("alone", "most", "least")
        marks = [F.bit_xor(F.xxhash64(F.lit(i), "id")).alias(f"mark{i}") for i in range(2)]
        groups = (
            sharing.groupBy("group", "element").agg(F.count("*").alias("sets"), F.count_if(~F.col("linked")).alias("open"), *marks)
            .where("sets > 1 AND open > 0").groupBy("group", "sets", "mark0", "mark1").agg(F.min("element").alias("element"))
        )
        groups = stored_copy(groups.select("group", "element", F.monotonically_increasing_id().alias("next")), "next-groups")
        chosen = sharing.join(groups, ["group", "element"]).select("group", "id", "next")
        regrouped = chosen.join(compared, ["group", "id"]).select(F.col("next").alias("group"), "id", "size", "elements")
        regrouped = stored_copy(regrouped, "regrouped")
        totals = regrouped.groupBy("group").agg(F.count("*").alias("sets"), F.sum(F.size("elements")).alias("elements"))
        small, large = _by_size(regrouped, totals)
        found.append(stored_copy(_compare_each(small, percent), "compared-groups"))
        sets = stored_copy(large, "large-groups")
    return reduce(DataFrame.unionAll, found, sets.selectExpr("id", "id AS least").limit(0))


def _differences(one: str, other: str) -> Column:
    return F.concat(F.array_except(one, other), F.array_except(other, one))
