"""Sorted sweeps over overlapping claims.

Within a bucket of the address space, claims are read in order of their start,
and a heap keeps those that are open.  The work per bucket is that of sorting it,
however many ranges it holds and however they nest; no claim is compared with every
other.  Rows stream through in sorted order, so memory holds the open claims only.

The same sweep runs along two axes: over addresses, to find who owns each stretch of
the address space, and over instants, to find who owned one address when.  Claims that hold
for some versions of the map only are swept once for all versions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_ROWS = 10_000
EVER = 2 ** 63 - 1       # bounds of time for claims without a first or last instant


def to_number(address: str) -> int:
    """A normal-form address as a number."""
    return int(address.replace(":", ""), 16)


def to_address(number: int) -> str:
    """The normal form of a number."""
    digits = f"{number:032x}"
    return ":".join([digits[k:k + 4] for k in range(0, 32, 4)])


def rank(priority: int | None, company_id) -> tuple:
    """Orderable rank of a claim: lower wins; a null priority comes last, then the lower company id."""
    return priority is None, priority or 0, company_id is not None, company_id


def resolve(claims: Iterable[tuple[int, int, tuple]]) -> Iterator[tuple[int, int, tuple]]:
    """Disjoint stretches with their best claim, from claims (first, last, rank) in order of ``first``.

    Bounds are inclusive.  Neighbouring stretches of equal rank are one; uncovered stretches are left out.
    """
    opened: list[tuple[tuple, int]] = []
    at, run = 0, None
    for first, last, own in chain(claims, [(None, None, None)]):
        while opened and (first is None or at < first):
            best, end = opened[0]
            if end < at:
                heappop(opened)
                continue
            until = end if first is None else min(end, first - 1)
            if run and run[2] == best and run[1] + 1 == at:
                run = (run[0], until, best)
            else:
                if run:
                    yield run
                run = (at, until, best)
            at = until + 1
        if first is not None:
            at = first
            heappush(opened, (own, last))
    if run:
        yield run


def _between(cuts: list[int], runs: list[tuple]) -> Iterator[tuple | None]:
    """The run (first, last, ...) that holds from each cut to the next, or None.  Runs are disjoint and in order."""
    waiting = iter(runs)
    run = next(waiting, None)
    for cut in cuts[:-1]:
        while run and run[1] < cut:
            run = next(waiting, None)
        yield run if run and run[0] <= cut else None


def _add_run(runs: list[tuple], first: int, last: int, *what) -> None:
    """Append a run of versions, or lengthen the one before if it is about the same."""
    if runs and runs[-1][1] + 1 == first and runs[-1][2:] == what:
        first = runs.pop()[0]
    runs.append((first, last, *what))


def resolve_versions(claims: Iterable[tuple[int, int, tuple, tuple[int, int]]]) -> Iterator[tuple[int, int, tuple, tuple[int, int]]]:
    """As ``resolve``, for claims that also have the first and last version for which they hold.

    A stretch comes once for each longest run of versions that have it alike, so one that no version changes
    comes once.  There is a heap for each span of versions, and only the best claims of the heaps are compared.
    """
    opened: dict[tuple[int, int], list[tuple[tuple, int]]] = {}
    shown: list[tuple[int, int, tuple, int]] = []       # by version: the open stretch's claim and first address
    at, best = 0, []
    for first, last, own, versions in chain(claims, [(None, None, None, None)]):
        while opened and (first is None or at < first):
            for span, heap in list(opened.items()):
                while heap and heap[0][1] < at:
                    heappop(heap)
                if not heap:
                    del opened[span]
            before, best = best, sorted((*span, heap[0][0]) for span, heap in opened.items())
            if best != before:
                owners = list(resolve(best))
                cuts = sorted({cut for run in chain(shown, owners) for cut in (run[0], run[1] + 1)})
                going, ended = [], []
                for a, b, old, new in zip(cuts, cuts[1:], _between(cuts, shown), _between(cuts, owners)):
                    stays = old and new and old[2] == new[2]
                    if old and not stays:
                        _add_run(ended, a, b - 1, *old[2:])
                    if new:
                        _add_run(going, a, b - 1, new[2], old[3] if stays else at)
                shown = going
                for a, b, owner, since in ended:
                    yield since, at - 1, owner, (a, b)
            if opened:
                after = min(heap[0][1] for heap in opened.values()) + 1
                at = after if first is None else min(after, first)
        if first is not None:
            at = first
            heappush(opened.setdefault(versions, []), (own, last))


def arrow_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def arrow_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*waiting), schema)], schema=schema)

    for row in rows:
        waiting.append(row)
        if len(waiting) >= OUTPUT_ROWS:
            yield packed()
            waiting = []
    if waiting:
        yield packed()


def arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def owned_pieces(pieces: DataFrame, groups: list[str], tasks: int, versions: list[str] = ()) -> DataFrame:
    """Who owns which part of each group's addresses.

    ``pieces`` has the ``groups`` columns, ``piece_start``, ``piece_end``, ``company_id`` and
    ``company_priority``.  The result has the same columns; its pieces are disjoint and as long
    as possible within their group.  The groups are dealt to ``tasks`` tasks: pieces are small but take
    time, so their size in bytes says little about how many tasks they need.

    ``versions`` names columns with the first and last version for which a piece holds.  The result has
    them too: each of its pieces comes once for every longest run of versions that have it.
    """
    columns = [*groups, "piece_start", "piece_end", "company_id", "company_priority", *versions]
    pieces = pieces.select(*columns)
    schema, width = arrow_schema(pieces.schema), len(groups)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def owners() -> Iterator[tuple]:
            for group, rows in groupby(arrow_rows(batches), itemgetter(slice(width))):
                claims = ((to_number(r[width]), to_number(r[width + 1]), rank(r[width + 3], r[width + 2]),
                           *([r[width + 4:]] if versions else [])) for r in rows)
                for first, last, (no_priority, priority, _, company), *held in (resolve_versions if versions else resolve)(claims):
                    yield *group, to_address(first), to_address(last), company, None if no_priority else priority, *chain(*held)

        return arrow_batches(owners(), schema)

    return (pieces.repartition(tasks, *groups).sortWithinPartitions(*groups, "piece_start")
            .mapInArrow(sweep, pieces.schema))


def timelines(claims: DataFrame, addresses: DataFrame, address: str) -> DataFrame:
    """For each address, its owners over time.

    ``claims`` has ``bucket``, ``piece_start``, ``piece_end``, ``company_id``, ``company_priority`` and
    the first and last moment at which the claim holds, ``valid_first`` and ``valid_last`` (long, null
    for no limit).  ``addresses`` has distinct normal forms and their ``bucket``.  The result
    has ``address`` and ``owners``: an array of (first, last, company_id) in order, without gaps of null owners.
    """
    company = claims.schema["company_id"].dataType
    sides = claims.select("bucket", F.col("piece_start").alias(address), F.lit(0).alias("kind"), "piece_end", "company_id",
                          "company_priority", "valid_first", "valid_last")
    both = sides.unionByName(addresses.select("bucket", address, F.lit(1).alias("kind")), allowMissingColumns=True)
    period = T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
                           T.StructField("company_id", company)])
    schema = T.StructType([T.StructField(address, T.StringType()), T.StructField("owners", T.ArrayType(period))])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def owners() -> Iterator[tuple]:
            for _, rows in groupby(arrow_rows(batches), itemgetter(0)):
                opened: list[tuple] = []
                known, next_end = [], None
                for _, at, kind, end, company_id, priority, first, last in rows:
                    if not kind:
                        claim = (-EVER if first is None else first, EVER if last is None else last, rank(priority, company_id))
                        opened.append((end, claim))
                        known = None
                        continue
                    if known is None or next_end is not None and next_end < at:
                        opened = [o for o in opened if o[0] >= at]
                        next_end = min((o[0] for o in opened), default=None)
                        known = [{"first": a, "last": b, "company_id": own[3]}
                                 for a, b, own in resolve(sorted((o[1] for o in opened), key=itemgetter(0)))]
                    yield at, known

        return arrow_batches(owners(), arrow_schema(schema))

    return both.repartition("bucket").sortWithinPartitions("bucket", address, "kind").mapInArrow(sweep, schema)
