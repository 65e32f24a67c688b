"""Listing ingestion end to end on made-up pages, and its laws on the stored pages."""

import datetime as dt
import hashlib

import pyarrow as pa
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobmart.operators import listings
from jobmart.schemas import BOARDS, LISTING_PAGES
from jobmart.sources.tables import Tables

SELECTORS = dict(
    card_selectors=[".job"],
    title_selectors=["h3"],
    company_selectors=[".co"],
    location_selectors=[".loc"],
    salary_selectors=[".pay"],
    date_selectors=["time"],
    description_selectors=[".desc"],
)


def board(name, strict=False):
    return dict(source_name=name, source_pos=0, url=f"https://{name}.example/list", base_url=f"https://{name}.example",
                strict_location=strict, **SELECTORS)


def card(title, company="Acme", loc="Phnom Penh", href=None, extra=""):
    href = href or "/jobs/" + title.lower().replace(" ", "-")
    co = f'<span class="co">{company}</span>' if company else ""
    lo = f'<span class="loc">{loc}</span>' if loc else ""
    return f'<div class="job"><h3>{title}</h3>{co}{lo}{extra}<a href="{href}">more</a></div>'


def page(page_id, source, cards):
    html = "<html><body><a href='/home'>Home</a>" + "".join(cards) + "</body></html>"
    return dict(page_id=page_id, source_name=source, url=f"https://{source}.example/list?p={page_id}", html=html,
                fetched_at=dt.datetime(2026, 1, 10, 8, 30, 15))


def frames(spark, pages, boards):
    return spark.createDataFrame(pages, LISTING_PAGES), spark.createDataFrame(boards, BOARDS)


def test_cap_gate_filters_and_defaults(spark):
    many = [card(f"Sales Officer {i}") for i in range(60)]
    many.insert(3, card("Login"))  # a navigation card: numbered, then filtered out
    few = [card(f"Cashier {i}") for i in range(4)]
    category_links = [card(f"Driver {i}", href=f"/c-jobs-driver-{i}") for i in range(6)]
    mixed = [
        card("Accountant", company=None, loc=None, extra="<p>Pay $800 - $1,000 per month, part-time</p>"),
        card("Teacher", loc="New York, NY"),
        card("Nurse", company=None, loc="Siem Reap"),
        card("Chef", loc="Kampot"),
        card("Junior Clerk", loc="Takeo"),
        card("Research Officer"),
        card("Barista"),
    ]
    pages = [
        page(1, "b1", many),
        page(2, "b1", few),
        page(3, "b1", category_links),
        page(4, "b1", mixed),
        page(5, "nope", many),
        dict(page(6, "b1", []), html=None),
        dict(page(7, "b1", []), html=""),
    ]
    pages_df, boards_df = frames(spark, pages, [board("b1")])
    rows = listings.ingest(pages_df, boards_df).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page_id"], []).append(r)
    assert set(by_page) == {1, 4}
    first = sorted(by_page[1], key=lambda r: r["card_pos"])
    assert len(first) == 50
    # card_pos counts cards before filtering: the Login card is position 4.
    assert [r["card_pos"] for r in first[:5]] == [1, 2, 3, 5, 6]
    assert first[0]["scraped_at"] == "2026-01-10T08:30:15Z"
    assert first[0]["source_url"] == "https://b1.example/jobs/sales-officer-0"
    assert first[0]["job_category"] == "Not specified" and first[0]["skills"] == ""

    fourth = {r["job_title"]: r for r in by_page[4]}
    # 'Teacher' is abroad; 'Research Officer' contains 'search'.
    assert set(fourth) == {"Accountant", "Nurse", "Chef", "Junior Clerk", "Barista"}
    acc = fourth["Accountant"]
    assert acc["company_name"] == "Not specified" and acc["location"] == "Cambodia"
    assert acc["salary"] == "$800 - $1,000 per month"
    assert acc["employment_type"] == "Part-time"
    assert acc["job_description"].startswith("Accountant Pay $800")
    assert fourth["Junior Clerk"]["experience_level"] == "Entry level"
    assert fourth["Chef"]["salary"] == "" and fourth["Chef"]["date_posted"] == ""


def test_strict_board_needs_local_place(spark):
    cards = [card(f"Officer {i}", loc=loc) for i, loc in enumerate(["Phnom Penh", "Hanoi", None, "Battambang", "Kandal", "Takeo"])]
    pages_df, boards_df = frames(spark, [page(1, "s", cards)], [board("s", strict=True)])
    got = sorted(r["location"] for r in listings.ingest(pages_df, boards_df).collect())
    assert got == ["Battambang", "Cambodia", "Kandal", "Phnom Penh", "Takeo"]


def test_job_id_depends_only_on_visible_fields(spark):
    pages_df, boards_df = frames(spark, [page(1, "b1", [card(f"Clerk {i}") for i in range(5)]),
                                         page(2, "b1", [card(f"Clerk {i}") for i in range(5)])], [board("b1")])
    rows = listings.ingest(pages_df, boards_df).collect()
    assert len(rows) == 10
    for r in rows:
        parts = [r["source_name"], r["job_title"], r["company_name"], r["location"], r["source_url"]]
        joined = "|".join(p.strip().lower() for p in parts if p)
        assert r["job_id"] == "JOB-" + hashlib.sha1(joined.encode()).hexdigest()[:12]
    assert len({r["job_id"] for r in rows}) == 5  # the re-fetched page repeats its rows


def test_laws_on_stored_pages(spark, medium):
    t = Tables(spark, medium)
    report = listings.quality_report(t.listing_pages, t.boards)
    postings = listings.ingest(t.listing_pages, t.boards)
    assert report.count() == t.listing_pages.count()
    counts = postings.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("card_pos").alias("k"))
    joined = report.join(counts, "page_id", "left").collect()
    for r in joined:
        assert r["passes"] == (r["n"] is not None), r["page_id"]
        if r["n"] is not None:
            assert r["n"] == r["k"] == r["accepted"] <= 50
    lengths = postings.select(F.length("job_title").alias("n")).agg(F.min("n"), F.max("n")).first()
    assert lengths[0] >= 4 and lengths[1] <= 120


def test_pages_that_cannot_be_parsed_are_counted(spark, monkeypatch):
    pages, boards = frames(spark, [page(1, "b1", [card("Cook")]), page(2, "b2", []), page(3, "unknown", [])], [board("b1"), board("b2")])
    seen = Observation()
    listings.ingest(pages, boards, seen=seen).collect()
    assert seen.get == {"pages": 3, "failed": 0, "failed_boards": []}

    broken = F.when(F.col("page_id") > 1, F.array().cast(listings.RAW_CARDS))
    monkeypatch.setattr(listings, "parse_cards", lambda *columns: F.struct(broken.alias("cards"), F.lit("made-up failure").alias("error")))
    seen = Observation()
    assert listings.ingest(pages, boards, seen=seen).count() == 0
    assert seen.get == {"pages": 3, "failed": 1, "failed_boards": ["b1"]}


def test_changes_between_fetches_of_a_listing(spark):
    """Made-up fetches: two on one day, ties in time, a cut page, and one that fails the gate."""
    def fetch(page_id, names, day, hour=8, source="b1", cut=False):
        made = page(page_id, source, [card(n) for n in names])
        return made | {"url": f"https://{source}.example/list", "fetched_at": dt.datetime(2026, 1, day, hour), "html": made["html"][:-7] if cut else made["html"] + " \n"}

    staff = [f"Officer {c}" for c in "ABCDEF"]
    pages = [
        fetch(9, staff, 1),
        fetch(3, [*staff[1:], "Cook", "Cook"], 1, 20),
        fetch(4, staff[:5], 2, cut=True),
        fetch(5, ["Cook"], 3),
        fetch(7, ["Cook", *staff[1:], "Driver"], 5),
        fetch(6, ["Cook", *staff[1:]], 5),
        fetch(8, ["Cook", "Driver", *staff[1:]], 5, 9),
        fetch(1, staff[:5], 2, source="b2"),
    ]
    pages_df, boards_df = frames(spark, pages, [board("b1"), board("b2")])
    postings = listings.ingest(listings.complete_pages(pages_df), boards_df).cache()
    got = listings.listing_changes(pages_df, postings).collect()
    assert {(r["page_id"], r["previous_page_id"], r["change"], r["job_title"]) for r in got} == {
        (3, 9, "vanished", "Officer A"), (3, 9, "appeared", "Cook"), (7, 6, "appeared", "Driver")
    }
    assert len(got) == 3 and {r["url"] for r in got} == {"https://b1.example/list"}
    assert {r["page_id"]: r["fetched_at"] for r in got} == {3: dt.datetime(2026, 1, 1, 20), 7: dt.datetime(2026, 1, 5, 8)}


def test_changes_add_up_on_stored_pages(spark, medium):
    t = Tables(spark, medium)
    postings = listings.ingest(listings.complete_pages(t.listing_pages), t.boards).cache()
    ids = {}
    for r in postings.select("page_id", "job_id").collect():
        ids.setdefault(r["page_id"], set()).add(r["job_id"])
    got = {}
    for r in listings.listing_changes(t.listing_pages, postings).collect():
        got.setdefault((r["previous_page_id"], r["page_id"]), {"appeared": set(), "vanished": set()})[r["change"]].add(r["job_id"])
    assert got
    for (older, newer), change in got.items():
        assert change == {"appeared": ids[newer] - ids[older], "vanished": ids[older] - ids[newer]}


def test_workers_hold_few_pages_at_once(spark):
    listings.pages_with_cards(*frames(spark, [page(1, "a", [card("Nurse")])], [board("a")]))
    rows_at_once = F.arrow_udf(lambda texts: pa.array([len(texts)] * len(texts), pa.int64()), "long").asNondeterministic()
    wide = spark.range(0, 1_000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("html"))
    most = wide.select(rows_at_once("html").alias("n")).agg(F.max("n")).first()[0]
    assert most * 10_000 <= 2 * listings.PAGE_BATCH_BYTES
