"""Versions, patches, prefixes and differences of the segment map, against brute force.  All ranges are made up."""

import ipaddress
import random

import pyarrow as pa
import pytest

import brute
from addrlabel.functions.buckets import splits_from_list
from addrlabel.operators.prefixes import aligned_blocks, map_prefixes, prefix_batches
from addrlabel.operators.segments import bucketed_segments, build_segments
from addrlabel.operators.sweep import OUTPUT_ROWS, rank, resolve, resolve_versions
from addrlabel.plans.segment_jobs import address_space_moved, balanced_split_points, map_diff

DDL = "company_id long, company_priority long, ip_range_start string, ip_range_end string"
BASE = brute.to_int("2001:0db8:0000:0000:0000:0000:0000:0000")
SPLITS = splits_from_list([brute.from_int(BASE + k) for k in (16, 32, 100)])


def _spans(seed, count=25, versions=4):
    draw = random.Random(seed)
    out = set()
    for company in range(count):
        a, b = sorted(draw.randrange(160) for _ in range(2))
        first, last = sorted(draw.choices(range(versions + 1), k=2)) if company % 3 else (0, versions)
        out.add((company, draw.choice([1, 2, None]), brute.from_int(BASE + a), brute.from_int(BASE + b), first, last))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("seed", range(30))
def test_claims_of_all_versions_resolve_as_those_of_each(seed):
    draw, last = random.Random(seed), 4
    claims = []
    for _ in range(draw.randrange(12)):
        (a, b), held = (sorted(draw.randrange(n) for _ in range(2)) for n in (20, last + 1))
        claims.append((a, b, rank(draw.choice([None, 1, 2]), draw.choice([None, 1, 2])), tuple(held)))
    claims.sort(key=lambda claim: claim[0])
    found = list(resolve_versions(claims))
    for version in range(last + 1):
        alone = list(resolve(claim[:3] for claim in claims if claim[3][0] <= version <= claim[3][1]))
        assert sorted((piece[:3] for piece in found if piece[3][0] <= version <= piece[3][1]), key=lambda p: p[0]) == alone
    ends = {(*piece[:3], piece[3][1] + 1) for piece in found}
    assert not ends & {(*piece[:3], piece[3][0]) for piece in found}


def test_prefixes_are_the_summary_of_each_owned_stretch(spark):
    rows = [r[:4] for r in _spans(3)]
    pieces = bucketed_segments(spark.createDataFrame(rows, DDL), SPLITS)
    runs = []
    for first, last, company, _ in brute.segments(rows):
        if runs and runs[-1][2] == company and brute.to_int(runs[-1][1]) + 1 == brute.to_int(first):
            runs[-1] = (runs[-1][0], last, company)
        else:
            runs.append((first, last, company))
    expected = {(net.network_address.exploded, net.prefixlen, company) for first, last, company in runs
                for net in ipaddress.summarize_address_range(ipaddress.ip_address(first), ipaddress.ip_address(last))}
    assert {tuple(r) for r in map_prefixes(pieces, SPLITS).collect()} == expected


def test_blocks_at_the_ends_of_the_address_space():
    top = 2 ** 128 - 1
    assert list(aligned_blocks(0, top)) == [(0, 0)]
    assert list(aligned_blocks(top, top)) == [(top, 128)]
    assert list(aligned_blocks(0, 2)) == [(0, 127), (2, 128)]


def test_companies_gain_and_lose_exactly_what_moved(spark):
    far = brute.from_int(2 ** 127)
    old = [(1, 1, brute.from_int(0), far), (2, 1, brute.from_int(2 ** 127 + 1), brute.from_int(2 ** 127 + 9))]
    new = [(1, 2, brute.from_int(0), brute.from_int(2 ** 127 + 3)), (2, 3, brute.from_int(2 ** 127 + 4), brute.from_int(2 ** 127 + 9))]
    maps = [build_segments(spark.createDataFrame(rows, DDL), SPLITS) for rows in (old, new)]
    moved = {tuple(r) for r in address_space_moved(map_diff(*maps, SPLITS)).collect()}
    assert moved == {(1, 3.0, 0.0), (2, 0.0, 3.0)}
    assert {tuple(r) for r in address_space_moved(map_diff(*maps[::-1], SPLITS)).collect()} == {(1, 0.0, 3.0), (2, 3.0, 0.0)}
    assert address_space_moved(map_diff(maps[0], maps[0], SPLITS)).count() == 0


def test_split_points_fill_every_bucket_alike(spark):
    numbers = random.Random(4).sample(range(10 ** 6), 1000)
    addresses = [brute.from_int(BASE + n) for n in numbers]
    table = spark.createDataFrame([(a,) for a in addresses + addresses[:300]], "ip string").repartition(7)
    got = sorted(tuple(r) for r in balanced_split_points(table, 64).collect())
    assert got == [(sorted(addresses)[k], k // 64) for k in range(64, 1000, 64)]
    assert balanced_split_points(spark.createDataFrame([(a,) for a in addresses[:64]], "ip string"), 64).count() == 0


def test_prefixes_leave_in_batches_of_bounded_size():
    # Each of these segments needs more than 200 blocks.
    bounds = [(brute.from_int((k << 120) + 1), brute.from_int((k + 1 << 120) - 2), k) for k in range(1, 200)]
    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*bounds)], ["seg_start", "seg_end", "company_id"])
    schema = pa.schema([("prefix_start", pa.string()), ("prefix_length", pa.int32()), ("company_id", pa.int64())])
    sizes = [found.num_rows for found in prefix_batches(iter([batch]), schema)]
    assert sum(sizes) > 200 * len(bounds) and max(sizes) <= OUTPUT_ROWS
