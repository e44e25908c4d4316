"""Mixing, sharding, boilerplate, spans and vectors on small built rows."""

import collections
import time
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendgate.llm import secrets
from spendgate.llm.boilerplate import drop_site_boilerplate, html_lines, url_host
from spendgate.llm.common import word_count
from spendgate.llm.components import connected_components
from spendgate.llm.embeddings import vector_groups
from spendgate.llm.mixing import mix_sources
from spendgate.llm.permutation import permuted
from spendgate.llm.sharding import assign_shards


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_reaches_every_place_once(spark, size):
    places = [row[0] for row in spark.range(size).select(
        permuted(F.col("id"), F.lit(size), F.lit("key"))).collect()]
    assert sorted(places) == list(range(size))
    assert size < 17 or places != sorted(places)


def test_shards_are_even_gapless_and_repeatable(spark, odd_documents):
    docs = spark.range(1003).withColumnRenamed("id", "doc_id")
    found = assign_shards(docs, 16).collect()
    shards = collections.defaultdict(list)
    for row in found:
        shards[row.shard].append(row.slot)
    assert {len(slots) for slots in shards.values()} == {62, 63}
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert sorted(found) == sorted(assign_shards(docs.repartition(7), 16).collect())
    assert sorted(row.slot for row in assign_shards(odd_documents, 1).collect()) == list(range(10))
    assert assign_shards(odd_documents.limit(0), 4).count() == 0


def expected_targets(sizes, repeats=3):
    """Share by weight, cut at the caps, and share what was cut again, until nothing is cut."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, target, free = sum(sizes.values()), {}, set(sizes)
    while True:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > repeats * sizes[s]}
        if not over:
            return target | share
        target |= {s: repeats * sizes[s] for s in over}
        free -= over


def test_mix_meets_the_targets(documents):
    rows = [(i, "word " * (i % 90), None, source) for source, count in
            (("a", 5), ("b", 300), ("c", 2), (None, 60), ("é", 40), ("z", 1)) for i in range(count)]
    found, slots, _ = mix_sources(documents(rows), word_count(F.col("text")), 16, 64)
    found = found.collect()
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken <= 3 * row.size
    assert len(found) == len(rows)
    wanted = expected_targets(sizes)
    for source in sizes:
        assert target[source] == pytest.approx(wanted[source])
        assert abs(taken[source] - target[source]) <= 1
    assert slots.groupBy("shard", "slot").count().where("count > 1").count() == 0
    assert slots.where("shard = 0").select("source").distinct().count() >= 3


def test_mix_is_the_same_however_the_rows_are_split(documents):
    """The words taken also equal those that the slots hold, counted one by one."""
    rows = [(i % 70 if i % 9 else None, "word " * (i % 23) + str(i % 50), None, "abc"[i % 3]) for i in range(400)]
    rows += [(7, "the same text", None, "a")] * 50
    mixes = [mix_sources(documents(rows).repartition(n), word_count(F.col("text")), 8, 16) for n in (1, 4, 9)]
    found = [sorted(mix[0].collect(), key=str) for mix in mixes]
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)
    blocks = collections.defaultdict(list)
    for row in mixes[0][2].where("block is not null").collect():
        blocks[row.source, row.block].append(row)
    taken = collections.Counter()
    for slot in mixes[0][1].collect():
        for word in range(slot.words):
            owner, = (row for row in blocks[slot.source, slot.block] if row["first"] <= word < row["last"])
            taken[owner.mark, owner.source, owner.copy] += 1
    by_document = lambda pairs: sorted((mark, source, n) for mark, source, n in pairs if n)
    assert by_document((mark, source, n) for (mark, source, _), n in taken.items()) == \
        by_document((row.mark, row.source, row.taken) for row in found[0])


def test_mix_of_odd_documents(odd_documents):
    mix = lambda docs: mix_sources(docs, word_count(F.col("text")), 16)[0].collect()
    assert sum(row.taken for row in mix(odd_documents)) == 50_000 + 1 + 2 + 3 + 4
    assert mix(odd_documents.limit(0)) == []


def test_site_lines_are_dropped_by_their_share_of_pages(spark):
    page = "<nav>Menu</nav><script>x < y</script><p>Own text {0}</p><p>Menu<br>{1}</p>"
    rows = [(i, f"http://Site.example/{i}", page.format(i, "Rare" if i < 2 else "")) for i in range(30)]
    rows += [(90, "http://small.example/", page.format(1, "")), (91, None, page.format(2, "")), (92, "nowhere", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("common", F.lit(1))
    found = {row.page_id: row for row in drop_site_boilerplate(
        pages, url_host(F.col("url")), html_lines(F.col("html"))).collect()}
    assert found[0].kept_lines == ["Own text 0", "Rare"] and found[0].dropped_lines == ["Menu", "Menu"]
    assert found[90].kept_lines == ["Menu", "Own text 1", "Menu"] == found[91].kept_lines[:1] + ["Own text 1", "Menu"]
    assert found[92].kept_lines == [] and len(found) == 33
    assert drop_site_boilerplate(pages.limit(0), url_host(F.col("url")), html_lines(F.col("html"))).count() == 0


@pytest.mark.parametrize("sign", ["<", "<!--", "<script>", "<div", "</script", "<!doctype"])
def test_pages_full_of_unclosed_tags_are_read_in_linear_time(spark, sign):
    page = "First<p>\tsecond\t</p>" + sign * (1_000_000 // len(sign))
    pages = spark.createDataFrame([("",), (page,)], "html string")
    lines = html_lines(F.col("html"))
    pages.select(lines).limit(1).collect()
    start = time.monotonic()
    assert pages.select(lines).collect()[1][0][:2] == ["First", "second"]
    assert time.monotonic() - start < 5


def spans(found):
    return sorted((row.doc_id, row.kind, row.start, row.end) for row in found.collect() if row.kind)


def test_secrets_and_linked_credentials(documents, odd_documents):
    # Made-up credentials.
    key, access = "Ab1/" * 10, "AKIA" + "X7" * 8
    rows = [(1, f"é token: abc password = 'hunter22' {access} {key}"), (2, f"only {key} here"),
            (3, f"{access} " + "far " * 200 + key), (4, "see https://example.com/a and user: somebody"),
            (5, f"user: somebody https://example.com/a secret=0123456789")]
    found = collections.defaultdict(list)
    for doc, kind, start, end in spans(secrets.find_secrets(documents(rows))):
        found[doc].append((kind, rows[doc - 1][1][start:end]))
    assert found == {
        1: [("access", access), ("assign", "password = 'hunter22"), ("key", key)], 3: [("access", access)],
        5: [("assign", "secret=0123456789"), ("endpoint", "https://example.com/a"), ("identifier", "user: somebody")]}
    assert secrets.find_secrets(odd_documents).count() == 10
    assert secrets.find_secrets(odd_documents.limit(0)).count() == 0


def test_a_long_part_does_not_hide_its_neighbours(documents):
    # Made-up credentials.
    text = f"token={'aB3' * 170} https://db.example/a user: somebody"
    far = f"token={'aB3' * 170} {'far ' * 90} https://db.example/a user: somebody"
    found = spans(secrets.find_secrets(documents([(1, text), (2, far)])))
    assert [row[:2] for row in found] == [(1, "assign"), (1, "endpoint"), (1, "identifier"), (2, "assign")]


def plain_personal_data(text):
    digits = lambda match: re.sub("[^0-9]", "", match[0])

    def luhn(match):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits(match)))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(m)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return {(kind, m.start(), m.end()) for kind, (pattern, valid) in kinds.items()
            for m in re.finditer(pattern, text) if valid(m)}


def test_vector_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        base = rows[rng.integers(len(rows))][1] if rows and i % 3 else rng.normal(size=16).tolist()
        moved = base if i % 5 == 0 else (np.array(base) + rng.normal(size=16) * 0.05).tolist()
        rows.append((i, [float(np.float32(x)) for x in moved], i % 2))
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, 1.0], 1), (904, [], 1),
           (905, rows[0][1], None), (906, rows[0][1][:8], 0), (907, [float("inf")] * 16, 1)]
    kind = "vec_id long, embedding array<float>, label int"
    vectors = spark.createDataFrame(rows + odd, kind).withColumn("same", F.lit("x"))
    found = {row.vec_id: (row.n_links, row.component_id) for row in vector_groups(vectors).collect()}
    x = np.array([row[1] for row in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(near, group, 999).min(axis=1))
    wanted = {i: (int(near[i].sum()), int(group[i])) for i in range(300)} | {row[0]: (0, row[0]) for row in odd}
    assert found == wanted
    assert vector_groups(vectors.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (5, 4), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()))
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 160)}
