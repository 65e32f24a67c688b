"""Listing pages to raw postings: card extraction, filters, per-page cap and quality gate.

The page is the unit of work.  Each page row is joined to its board's profile
(a small dimension that the planner broadcasts), its HTML is parsed once into
an array of raw cards by an Arrow UDF, and everything after that -- defaults,
title and location filters, the salary phrase, the 50-card cap and the
quality gate -- runs as native higher-order functions on that array.  Cards
of one page therefore never leave the page's row, and no shuffle is needed
to cap or gate pages, however many pages there are.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobmart import rules
from jobmart.functions import cleaning as C
from jobmart.functions.text import collapse_ws, contains_any, first_rule
from jobmart.operators.validation import probable_title
from jobmart.operators.partitioning import spread
from jobmart.session import bound_batches, ship_library

MAX_CARDS_PER_PAGE = rules.CARDS_PER_PAGE
ERROR_TEXT_LIMIT = 500
# A worker holds the HTML of so many bytes at once, with the cards found in it.
PAGE_BATCH_BYTES = 1_000_000

SELECTOR_FIELDS = {
    "card": "card_selectors",
    "title": "title_selectors",
    "company": "company_selectors",
    "location": "location_selectors",
    "salary": "salary_selectors",
    "date": "date_selectors",
    "description": "description_selectors",
}

RAW_CARD = T.StructType(
    [
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("salary", T.StringType()),
        T.StructField("posted", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("card_text", T.StringType()),
        T.StructField("link", T.StringType()),
    ]
)
RAW_CARDS = T.ArrayType(RAW_CARD)
# What reading a page gives: its cards, or NULL and the error's text.
READ_PAGE = T.StructType([T.StructField("cards", RAW_CARDS), T.StructField("error", T.StringType())])

_ARROW_PAGE = pa.struct([("cards", pa.list_(
    pa.struct(
        [pa.field("card_pos", pa.int32())]
        + [pa.field(f.name, pa.string()) for f in RAW_CARD.fields if f.name != "card_pos"]
    )
)), ("error", pa.string())])

_compiled: dict = {}


def _selectors_for(key: tuple):
    from jobmart.functions.html import compile_selectors

    if key not in _compiled:
        _compiled[key] = {name: compile_selectors(sels) for name, sels in zip(SELECTOR_FIELDS, key)}
    return _compiled[key]


def _parse_cards(html, base_url, card, title, company, location, salary, date, description):
    """Raw cards of each page (an Arrow batch of pages at a time); a page that can't be read has its error instead."""
    from jobmart.functions.html import extract_cards

    sels = [s.to_pylist() for s in (card, title, company, location, salary, date, description)]
    out = []
    for i, (page, base) in enumerate(zip(html.to_pylist(), base_url.to_pylist())):
        if page is None or sels[0][i] is None:
            out.append({"cards": []})
            continue
        key = tuple(tuple(s[i] or ()) for s in sels)
        try:
            out.append({"cards": extract_cards(page, base, _selectors_for(key))})
        except Exception as error:  # a malformed page costs its own rows only, whatever is wrong with it
            out.append({"error": f"{type(error).__name__}: {error}"[:ERROR_TEXT_LIMIT]})
    return pa.array(out, type=_ARROW_PAGE)


# Marked non-deterministic only so the optimizer evaluates it once per page
# instead of copying it into every expression that reads its result.
parse_cards = F.arrow_udf(_parse_cards, READ_PAGE).asNondeterministic()


def pages_with_cards(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Every page with its board's settings and its raw `cards`: empty for unknown boards, NULL if it can't be parsed.

    `error` tells what went wrong with such a page; `known_board` and `has_html` are flags.
    """
    ship_library(pages.sparkSession)
    bound_batches(pages.sparkSession, PAGE_BATCH_BYTES)
    if not pages.isStreaming:
        # Parsing is CPU-bound Python; a table stored as few large splits
        # would otherwise parse on a few cores only.
        pages = spread(pages)
    profile = boards.select("source_name", "base_url", "strict_location", *SELECTOR_FIELDS.values())
    joined = pages.select("page_id", "source_name", "url", "html", "fetched_at").join(profile, "source_name", "left")
    known = F.col("card_selectors").isNotNull()
    read = F.when(known, parse_cards(F.col("html"), F.col("base_url"), *[F.col(c) for c in SELECTOR_FIELDS.values()]))
    return joined.withColumn("_read", read).select(
        "page_id",
        "source_name",
        "url",
        "fetched_at",
        F.coalesce(F.col("strict_location"), F.lit(False)).alias("strict_location"),
        F.when(known, F.col("_read.cards")).otherwise(F.array().cast(RAW_CARDS)).alias("cards"),
        F.col("_read.error").alias("error"),
        known.alias("known_board"),
        (F.coalesce("html", F.lit("")) != "").alias("has_html"),
    )


def salary_phrase(text: Column) -> Column:
    """The first salary phrase found in `text`, by pattern order, whitespace-collapsed; else ''."""
    found = [F.nullif(F.regexp_extract(text, "(?iU)" + p, 0), F.lit("")) for p in rules.CARD_SALARY_PATTERNS]
    return F.coalesce(*[collapse_ws(f) for f in found], F.lit(""))


def location_allowed(location: Column, strict: Column) -> Column:
    """Not a foreign place; on strict boards it must also name a local place."""
    lowered = F.lower(location)
    local = contains_any(lowered, rules.LOCAL_LOCATION_PHRASES)
    return ~contains_any(lowered, rules.FOREIGN_LOCATION_PHRASES) & (~strict | local)


def is_detail_url(url: Column) -> Column:
    bad = contains_any(url, rules.NON_DETAIL_URL_FRAGMENTS)
    for ending in rules.NON_DETAIL_URL_SUFFIXES:
        bad = bad | url.endswith(ending)
    return ~bad


def _card_record(c: Column, page_url: Column) -> Column:
    """A raw card with defaults applied and the fields the gate needs."""
    title = F.coalesce(c["title"], F.lit(""))
    text = c["card_text"]
    return F.struct(
        c["card_pos"].alias("card_pos"),
        title.alias("job_title"),
        F.coalesce(c["company"], F.lit("Not specified")).alias("company_name"),
        F.coalesce(c["location"], F.lit("Cambodia")).alias("location"),
        F.coalesce(c["salary"], salary_phrase(text)).alias("salary"),
        F.coalesce(c["posted"], F.lit("")).alias("date_posted"),
        F.coalesce(c["description"], F.nullif(text, F.lit("")), title).alias("job_description"),
        F.coalesce(c["link"], page_url).alias("source_url"),
        text.alias("card_text"),
    )


def accepted_cards(pages: DataFrame, max_cards: int = MAX_CARDS_PER_PAGE) -> DataFrame:
    """Adds `accepted`: each page's cards passing the filters, first `max_cards`, in card order."""
    records = F.transform(F.coalesce("cards", F.array().cast(RAW_CARDS)), lambda c: _card_record(c, F.col("url")))
    kept = F.filter(
        records,
        lambda r: probable_title(r["job_title"]) & location_allowed(r["location"], F.col("strict_location")),
    )
    return pages.withColumn("accepted", F.slice(kept, 1, max_cards))


def with_quality(pages: DataFrame) -> DataFrame:
    """Adds the gate's counts over `accepted` and `passes`."""
    acc = F.col("accepted")
    company_or_salary = F.size(
        F.filter(acc, lambda r: (r["company_name"] != "Not specified") | (collapse_ws(r["salary"]) != ""))
    )
    detail = F.size(F.filter(acc, lambda r: is_detail_url(r["source_url"])))
    n = F.size(acc)
    return (
        pages.withColumn("n_accepted", n.cast("long"))
        .withColumn("with_company_or_salary", company_or_salary.cast("long"))
        .withColumn("detail_urls", detail.cast("long"))
        .withColumn(
            "passes",
            (F.col("n_accepted") >= rules.GATE_MIN_CARDS)
            & (F.col("with_company_or_salary") >= F.lit(rules.GATE_MIN_COMPANY_OR_SALARY_SHARE) * F.col("n_accepted"))
            & (F.col("detail_urls") >= F.lit(rules.GATE_MIN_DETAIL_URL_SHARE) * F.col("n_accepted")),
        )
    )


def quality_report(pages: DataFrame, boards: DataFrame) -> DataFrame:
    """Per page: accepted cards, the gate's measures and whether the page passes."""
    gated = with_quality(accepted_cards(pages_with_cards(pages, boards)))
    return gated.select(
        "page_id",
        "source_name",
        F.col("n_accepted").alias("accepted"),
        "with_company_or_salary",
        "detail_urls",
        "passes",
    )


def failed_pages(pages: DataFrame, boards: DataFrame, max_cards: int = MAX_CARDS_PER_PAGE) -> DataFrame:
    """Every page that gives no postings, the first `reason` that applies, and the `error` text of unreadable ones."""
    judged = with_quality(accepted_cards(pages_with_cards(pages, boards), max_cards))
    reason = (
        F.when(~F.col("known_board"), "unknown_board")
        .when(~F.col("has_html"), "no_html")
        .when(F.col("cards").isNull(), "error")
        .when(F.size("cards") == 0, "no_cards")
        .when(F.col("n_accepted") == 0, "all_rejected")
        .when(~F.col("passes"), "low_quality")
    )
    return judged.select("page_id", "source_name", "url", "fetched_at", reason.alias("reason"), "error").where(F.col("reason").isNotNull())


def postings_from_pages(gated: DataFrame) -> DataFrame:
    """One raw posting per accepted card of every passing page."""
    rows = gated.where("passes").select(
        "page_id", "source_name", "fetched_at", F.inline("accepted")
    )
    text = F.lower(F.col("card_text"))
    return rows.select(
        F.col("page_id"),
        F.col("card_pos"),
        C.stable_job_id(
            F.col("source_name"), F.col("job_title"), F.col("company_name"), F.col("location"), F.col("source_url")
        ).alias("job_id"),
        "source_name",
        "job_title",
        "company_name",
        "location",
        "salary",
        first_rule(text, rules.CARD_EMPLOYMENT_KEYWORDS, rules.CARD_DEFAULT).alias("employment_type"),
        first_rule(text, rules.CARD_EXPERIENCE_KEYWORDS, rules.CARD_DEFAULT).alias("experience_level"),
        F.lit("Not specified").alias("job_category"),
        "job_description",
        F.lit("").alias("skills"),
        "date_posted",
        "source_url",
        F.date_format(F.col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("scraped_at"),
    )


def ingest(pages: DataFrame, boards: DataFrame, max_cards: int = MAX_CARDS_PER_PAGE, seen: Observation | None = None) -> DataFrame:
    """Raw postings from listing pages (works on batch and streaming page frames).

    `seen` receives the number of `pages`, how many `failed` to be parsed and
    `failed_boards`, the boards these came from.
    """
    parsed = pages_with_cards(pages, boards)
    if seen:
        failed = F.col("cards").isNull()
        parsed = parsed.observe(
            seen,
            F.count(F.lit(1)).alias("pages"),
            F.count_if(failed).alias("failed"),
            F.collect_set(F.when(failed, F.col("source_name"))).alias("failed_boards"),
        )
    return postings_from_pages(with_quality(accepted_cards(parsed, max_cards)))


def complete_pages(pages: DataFrame) -> DataFrame:
    """The pages that were fetched to their end, so that a posting missing from them is really gone."""
    return pages.where(F.col("html").rlike(r"(?U)</html>\s*\z"))


def fetch_pairs(fetches: DataFrame) -> DataFrame:
    """Every fetch of a listing (same board and address) with the fetch just before it, `previous_page_id`.

    Fetches are ordered within days; only each day's last one meets the other days of its
    listing, so a listing that is fetched all the time is spread over many tasks.
    """
    moment, listing = F.struct("fetched_at", "page_id"), ["source_name", "url"]
    dated = fetches.select("page_id", *listing, "fetched_at", F.to_date("fetched_at").alias("day"))
    days = dated.groupBy(*listing, "day").agg(F.max(moment)["page_id"].alias("last"))
    earlier = days.select(*listing, "day", F.lag("last").over(Window.partitionBy(*listing).orderBy("day")).alias("before"))
    inside = F.lag("page_id").over(Window.partitionBy(*listing, "day").orderBy("fetched_at", "page_id"))
    paired = dated.withColumn("inside", inside).join(earlier, [*listing, "day"])
    return paired.select("page_id", F.coalesce("inside", "before").alias("previous_page_id"), "fetched_at", *listing).where(F.col("previous_page_id").isNotNull())


def listing_changes(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Postings that appeared on or vanished from each listing since the fetch before.

    `postings` are those that `ingest` finds on `complete_pages`, best stored first; pages
    without any are passed over.  Both fetches' postings meet by newer fetch and job id,
    and an id found on one side only is a change, told by its first card there.
    """
    pairs = fetch_pairs(pages.join(postings.select("page_id"), "page_id", "left_semi"))
    newer, older = (F.struct(F.col(page).alias("page"), F.lit(change).alias("change")) for page, change in (("page_id", "appeared"), ("previous_page_id", "vanished")))
    sides = pairs.select(F.struct("previous_page_id", "fetched_at", "source_name", "url").alias("fetch"), F.col("page_id").alias("newer"), F.inline(F.array(newer, older)))
    card = F.struct("card_pos", "job_title", "company_name", "source_url").alias("card")
    found = sides.join(postings.select(F.col("page_id").alias("page"), "job_id", card), "page")
    compared = found.groupBy(F.col("newer").alias("page_id"), "job_id").agg(
        F.min("change").alias("change"), F.max("change").alias("_other"), F.min("card").alias("card"), F.min("fetch").alias("fetch")
    )
    return compared.where(F.col("change") == F.col("_other")).select(
        "page_id", "fetch.previous_page_id", "fetch.fetched_at", "fetch.source_name", "fetch.url", "job_id", "change", "card.job_title", "card.company_name", "card.source_url"
    )
