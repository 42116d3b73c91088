"""Audits against plain Python versions over the landed tables."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from consentlake.functions.parse import parse_instant
from consentlake.plans import audits
from consentlake.sources.tables import read_table


def first_arrivals(feed):
    seen, done = set(), set()
    for r in sorted(feed, key=lambda r: r.seq):
        if r.seq in done or (r.id is not None and r.id in seen):
            continue
        done.add(r.seq)
        seen.add(r.id)
        yield r


def person(r):
    return r.person_id if r.person_user_id is None else r.person_user_id


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_name_the_key_of_their_time(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rotations = {}
    for r in first_arrivals(read_table(spark, data_dir, "field_changes").collect()):
        if r.event == "key_rotated":
            rotations.setdefault(person(r), []).append((r.ingested_at.astimezone(timezone.utc), r.seq))
    expected = set()
    documents = read_table(spark, data_dir, "company_documents").where("person_user_id IS NOT NULL")
    for r in documents.select("id", "person_user_id", parse_instant("created_at").alias("made")).collect():
        if r.made is None:
            expected.add((r.id, r.person_user_id, None, None, None))
            continue
        made = r.made.astimezone(timezone.utc)
        monday = datetime(made.year, made.month, made.day, tzinfo=timezone.utc) - timedelta(days=made.weekday())
        own = rotations.get(r.person_user_id, [])
        used, valid = max((s for t, s in own if t < monday), default=None), max((s for t, s in own if t <= made), default=None)
        expected.add((r.id, r.person_user_id, used, valid, used == valid))
    got = [tuple(r) for r in audits.find_unreadable_documents(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_and_listing_are_compared(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    kept, listed = {}, {}
    for r in first_arrivals(read_table(spark, data_dir, "field_changes").collect()):
        if r.event == "connection_deleted":
            kept = {k: v for k, v in kept.items() if k[0] != person(r)}
        elif r.event == "field_deleted":
            kept.pop((person(r), r.slug), None)
        elif r.event == "field_updated":
            kept[person(r), r.slug] = (r.value, r.value_url)
    for r in read_table(spark, data_dir, "connections").collect():  # in stored order
        owner = next((x for x in (r.user_id, r.person_id, r.person_user_id) if x is not None), None)
        listed |= {(owner, slug): (v.value, v.value_url) for slug, v in (r["values"] or {}).items()}
    expected = set()
    for key in kept.keys() | listed.keys():
        a, b = kept.get(key), listed.get(key)
        if None not in key and a != b:
            expected.add((*key, "missing" if a is None else "extra" if b is None else "changed", *(a or (None, None)), *(b or (None, None))))
    got = [tuple(r) for r in audits.reconcile_values(spark, data_dir).collect()]
    assert len(got) == len(expected) and set(got) == expected
