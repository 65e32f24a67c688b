"""Column expressions that clean one field of a raw posting.

Each function maps raw text columns to a cleaned column, with the ordered rule
sets of `jobmart.rules` as defaults.  Everything stays a native Spark
expression: regular expressions, `when` chains and higher-order array
functions, so a cleaning pass is a single projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobmart import rules
from jobmart.functions.text import (
    WORD_END,
    WORD_START,
    WS_RUN,
    clean_text,
    col_or_name,
    collapse_ws,
    contains_any,
    dup_key_part,
    first_rule,
    strip_chars,
    translate_khmer_digits,
)

CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def standardize_title(c: Column | str, acronyms: list[tuple[str, str]] = rules.TITLE_ACRONYMS) -> Column:
    """Trim edge separators, capitalize each run of cased letters, restore acronyms.

    NULL or blank gives 'Not Specified' (the default is title-cased too); a
    title of only separators gives 'Not specified'.
    """
    return _once(strip_chars(clean_text(c), " -|"), lambda text: _title_case(text, acronyms))


def _title_case(text: Column, acronyms: list[tuple[str, str]]) -> Column:
    runs = F.regexp_extract_all(text, F.lit(f"[{CASED}]+|[^{CASED}]+"), 0)
    cased = F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(f"^[{CASED}]"),
                F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
            ).otherwise(r),
        ),
        "",
    )
    for word, upper in acronyms:
        cased = F.regexp_replace(cased, f"{WORD_START}{word}{WORD_END}", upper)
    return F.when(text == "", F.lit("Not specified")).otherwise(cased)


def clean_company(c: Column | str) -> Column:
    """Drop a leading 'company:' or 'employer:' label and edge separators.

    May return '' (for example for a bare 'Company:'); callers turn that into
    NULL once deduplication is done.
    """
    text = F.regexp_replace(clean_text(c), r"(?i)^(company|employer)\s*:\s*", "")
    return strip_chars(text, " -|")


def normalize_location(
    c: Column | str,
    aliases: list[tuple[str, str]] = rules.LOCATION_ALIASES,
    default: str = rules.DEFAULT_LOCATION,
) -> Column:
    """Map free text to a province, remote, multiple provinces or the default.

    The alias found at the lowest position wins and ties go to the earlier
    alias, which is exactly how a regex alternation in list order behaves.
    """
    alternation = "(" + "|".join(_regex_escape(a) for a, _ in aliases) + ")"
    lookup = F.create_map(*[x for a, p in aliases for x in (F.lit(a), F.lit(p))])

    def place(text: Column) -> Column:
        matched = F.regexp_extract(text, alternation, 1)
        return (
            F.when(text.contains("remote"), F.lit(rules.REMOTE_LOCATION))
            .when(text.contains("multiple provinces"), F.lit(rules.MULTIPLE_LOCATION))
            .otherwise(F.coalesce(F.element_at(lookup, matched), F.lit(default)))
        )

    # The lowered text is bound once per row, as every branch reads it.
    return _once(F.lower(strip_chars(clean_text(c, default), ", ")), place)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def detect_currency(salary_text: Column) -> Column:
    """USD for '$' or 'usd'; else KHR for 'khr', 'riel' or '៛'; else USD."""
    lowered = F.lower(salary_text)
    return (
        F.when(salary_text.contains("$") | lowered.contains("usd"), F.lit("USD"))
        .when(contains_any(lowered, ["khr", "riel"]) | salary_text.contains("៛"), F.lit("KHR"))
        .otherwise(F.lit("USD"))
    )


def salary_struct(c: Column | str, khr_per_usd: float = rules.KHR_PER_USD) -> Column:
    """Parse salary text into struct(salary_min, salary_max, salary_avg, salary_currency).

    Amounts are monthly US dollars rounded to cents: every number (with an
    optional 'k' meaning thousands) of at least 50 counts; riel amounts are
    divided by the exchange rate and yearly amounts by 12.
    """
    return _once(clean_text(c, None), lambda text: _salary_from_text(text, khr_per_usd))


def _salary_from_text(text: Column, khr_per_usd: float) -> Column:
    currency = detect_currency(text)

    def amounts(lowered: Column) -> Column:
        """The divided smallest and largest amount; NULL for a text without any."""
        numbers = F.regexp_extract_all(lowered, F.lit(r"([0-9]+(?:\.[0-9]+)?)\s*(k?)"), 0)
        values = F.transform(
            numbers, lambda n: F.translate(n, "k", "").cast("double") * F.when(n.endswith("k"), F.lit(1000.0)).otherwise(F.lit(1.0))
        )
        divisor = F.when(currency == "KHR", F.lit(float(khr_per_usd))).otherwise(F.lit(1.0)) * F.when(
            contains_any(lowered, ["year", "annual", "annum"]), F.lit(12.0)
        ).otherwise(F.lit(1.0))
        return _once(
            F.filter(values, lambda v: v >= 50),
            lambda v: F.struct(
                F.bround(F.array_min(v) / divisor, 2).alias("lo"),
                F.bround(F.array_max(v) / divisor, 2).alias("hi"),
            ),
        )

    return _once(
        _once(F.lower(F.regexp_replace(translate_khmer_digits(text), ",", "")), amounts),
        lambda a: F.struct(
            a["lo"].alias("salary_min"),
            a["hi"].alias("salary_max"),
            ((a["lo"] + a["hi"]) / 2).alias("salary_avg"),
            F.when(text.isNull(), F.lit("Unknown")).otherwise(currency).alias("salary_currency"),
        ),
    )


# Absolute date forms tried in order after the ISO form, each with the shape
# a text must have before parsing is attempted (a failed parse is costly).
DATE_FORMATS = [
    ("M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("MMM d, yyyy", r"^[A-Za-z]{3} \d{1,2}, \d{4}$"),
    ("MMMM d, yyyy", r"^[A-Za-z]{3,} \d{1,2}, \d{4}$"),
    ("d MMM yyyy", r"^\d{1,2} [A-Za-z]{3} \d{4}$"),
    ("d MMMM yyyy", r"^\d{1,2} [A-Za-z]{3,} \d{4}$"),
    ("d-MMM-yyyy", r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"),
    ("yyyy/M/d", r"^\d{4}/\d{1,2}/\d{1,2}$"),
]
ISO_DATE_OR_TIME = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
FIRST_DATE = "0001-01-01"


def _iso_timestamp(text: Column, pattern: str) -> Column:
    normalized = F.regexp_replace(text, r"(Z|[+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(pattern), F.try_to_timestamp(normalized))


def parse_date_posted(c: Column | str, as_of: dt.date | str = "2026-01-15") -> Column:
    """Absolute or relative posted-date text to a DATE, else NULL.

    Rules, first applicable wins: an absolute date (ISO first, offsets taken to
    UTC); 'N day'; 'N month' as 30 days each; 'today' or 'just posted';
    'yesterday'.

    The cleaned text is bound once per row (a one-element transform) so the
    many format tests below read it instead of re-cleaning it each time.
    """
    return _once(clean_text(c, None), lambda text: _date_from_text(text, F.to_date(F.lit(str(as_of)))))


def _once(value: Column, body) -> Column:
    """`body(v)` with `value` computed once and bound to `v`."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _date_from_text(text: Column, as_of_col: Column) -> Column:
    absolute = F.coalesce(
        F.to_date(_iso_timestamp(text, ISO_DATE_OR_TIME)),
        *[F.when(text.rlike(shape), F.try_to_date(text, fmt)) for fmt, shape in DATE_FORMATS],
    )
    return F.coalesce(absolute, _once(F.lower(text), lambda lowered: _relative_date(lowered, as_of_col)))


def _relative_date(lowered: Column, as_of_col: Column) -> Column:
    days = F.regexp_extract(lowered, r"([0-9]+)\s+day", 1)
    months = F.regexp_extract(lowered, r"([0-9]+)\s+month", 1)
    return (
        F.when(days != "", _days_before(as_of_col, days, 1))
        .when(months != "", _days_before(as_of_col, months, 30))
        .when(lowered.contains("today") | lowered.contains("just posted"), as_of_col)
        .when(lowered.contains("yesterday"), F.date_sub(as_of_col, 1))
    )


def _days_before(day: Column, count: Column, unit: int) -> Column:
    """`day` minus `count` (digits) times `unit` days; NULL before the first date there is."""
    n = count.try_cast("decimal(38,0)")
    return F.when(n <= F.floor(F.datediff(day, F.to_date(F.lit(FIRST_DATE))) / unit), F.date_sub(day, n.try_cast("int") * unit))


def parse_scraped_at(c: Column | str) -> Column:
    """ISO-8601 date-time text to a UTC timestamp truncated to seconds, else NULL."""
    text = clean_text(c, None)
    return F.date_trunc("second", _iso_timestamp(text, ISO_DATE_TIME))


def category_text(title: Column, description: Column) -> Column:
    """Lowercased ' title description ', the text category keywords are sought in."""
    return F.lower(F.concat(F.lit(" "), title, F.lit(" "), description, F.lit(" ")))


def experience_text(title: Column, description: Column) -> Column:
    return F.lower(F.concat(title, F.lit(" "), description))


def employment_text(description: Column) -> Column:
    return F.lower(description)


def keep_given(given_clean: Column, inferred: Column) -> Column:
    """A cleaned given label wins unless it is exactly 'Not specified'."""
    return F.when(given_clean != "Not specified", given_clean).otherwise(inferred)


def category_rules(text: Column, keywords: list[tuple[str, list[str]]] = rules.CATEGORY_KEYWORDS) -> Column:
    return first_rule(text, keywords, rules.DEFAULT_CATEGORY)


def experience_rules(text: Column) -> Column:
    return first_rule(text, rules.EXPERIENCE_KEYWORDS, rules.DEFAULT_EXPERIENCE)


def employment_rules(text: Column) -> Column:
    return first_rule(text, rules.EMPLOYMENT_KEYWORDS, rules.DEFAULT_EMPLOYMENT)


def duplicate_key(title: Column, company: Column, location: Column) -> Column:
    """Normalized title, company and location joined by '|'."""
    return F.concat_ws("|", dup_key_part(title), dup_key_part(company), dup_key_part(location))


def stable_job_id(*parts: Column) -> Column:
    """'JOB-' + the first 12 hex digits of SHA-1 over the non-empty parts.

    Empty parts are skipped before trimming; the rest are trimmed, lowercased
    and joined by '|'.
    """
    kept = [F.when(p != "", F.lower(F.trim(p))) for p in parts]
    return F.concat(F.lit("JOB-"), F.substring(F.sha1(F.concat_ws("|", *kept)), 1, 12))


__all__ = [
    "standardize_title",
    "clean_company",
    "normalize_location",
    "detect_currency",
    "salary_struct",
    "parse_date_posted",
    "parse_scraped_at",
    "category_text",
    "experience_text",
    "employment_text",
    "keep_given",
    "category_rules",
    "experience_rules",
    "employment_rules",
    "duplicate_key",
    "stable_job_id",
    "collapse_ws",
    "col_or_name",
    "WS_RUN",
]
