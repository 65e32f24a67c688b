"""Rule sets for cleaning, classifying and tagging Cambodian job postings.

Every rule set is ordered: the first matching entry wins, so the order below is
part of the behaviour.  Operators take these as default arguments, so another
market can pass its own lists without touching the code.
"""

from __future__ import annotations

# Exchange rate used to turn riel amounts into US dollars.
KHR_PER_USD = 4100

# Job categories and their keywords, in priority order.  A keyword is a plain,
# lowercase substring of " title description " (note the padding spaces).
CATEGORY_KEYWORDS: list[tuple[str, list[str]]] = [
    ("Information Technology", ["software", "developer", "data", "it ", "network", "system", "programmer", "helpdesk"]),
    ("Accounting / Finance", ["accountant", "account officer", "account receivable", "finance", "financial", "tax", "audit", "bookkeeper"]),
    ("Banking / Finance", ["bank", "teller", "credit", "loan", "microfinance", "risk"]),
    ("Sales / Marketing", ["sales", "marketing", "business development", "digital marketing"]),
    ("Customer Service", ["customer service", "call center", "support representative"]),
    ("Human Resources", ["human resources", "hr ", "recruit", "payroll"]),
    ("Administration", ["admin", "assistant", "secretary", "office"]),
    ("Operations", ["operation", "supervisor", "branch manager"]),
    ("Logistics / Supply Chain", ["logistics", "warehouse", "supply chain", "delivery", "procurement"]),
    ("Education / Training", ["teacher", "trainer", "training", "education", "lecturer"]),
    ("Hospitality / Tourism", ["hotel", "restaurant", "tourism", "front office", "guest"]),
    ("Creative / Design", ["designer", "graphic", "creative", "media", "video"]),
    ("NGO / Development", ["ngo", "development", "project coordinator", "monitoring", "evaluation"]),
    ("Healthcare", ["medical", "nurse", "health", "doctor", "pharmacy"]),
    ("Manufacturing", ["factory", "manufacturing", "production", "quality control"]),
    ("Legal / Compliance", ["legal", "compliance", "law", "contract"]),
    ("Business Administration", ["executive assistant", "management", "business administration"]),
]
STANDARD_CATEGORIES: list[str] = [name for name, _ in CATEGORY_KEYWORDS]
DEFAULT_CATEGORY = "Other"

# Experience levels inferred from the cleaned "title description" text, in order.
EXPERIENCE_KEYWORDS: list[tuple[str, list[str]]] = [
    ("Internship", ["intern", "internship"]),
    ("Entry level", ["junior", "entry level", "fresh graduate", "assistant"]),
    ("Senior level", ["senior", "lead", "manager", "head of", "supervisor"]),
]
DEFAULT_EXPERIENCE = "Mid level"

# Employment types inferred from the cleaned description alone, in order.
EMPLOYMENT_KEYWORDS: list[tuple[str, list[str]]] = [
    ("Internship", ["intern"]),
    ("Contract", ["contract", "consultant", "consultancy"]),
    ("Part-time", ["part-time", "part time"]),
    ("Freelance", ["freelance"]),
]
DEFAULT_EMPLOYMENT = "Full-time"

# Employment and experience guesses made from a listing card's text at ingest.
# They differ from the cleaning rules above: part-time is tested before contract.
CARD_EMPLOYMENT_KEYWORDS: list[tuple[str, list[str]]] = [
    ("Internship", ["intern"]),
    ("Part-time", ["part-time", "part time"]),
    ("Contract", ["contract", "consultant", "consultancy"]),
    ("Freelance", ["freelance"]),
]
CARD_EXPERIENCE_KEYWORDS: list[tuple[str, list[str]]] = [
    ("Internship", ["intern"]),
    ("Entry level", ["fresh graduate", "entry level", "junior"]),
    ("Senior level", ["senior", "manager", "head of"]),
]
CARD_DEFAULT = "Not specified"

# Location aliases (lowercase substrings) and the province each one means.
# The alias found at the lowest position wins; ties go to the earlier alias.
LOCATION_ALIASES: list[tuple[str, str]] = [
    ("phnom penh", "Phnom Penh"),
    ("phnum penh", "Phnom Penh"),
    ("pp", "Phnom Penh"),
    ("ppsez", "Phnom Penh"),
    ("sen sok", "Phnom Penh"),
    ("toul kork", "Phnom Penh"),
    ("chamkarmon", "Phnom Penh"),
    ("mean chey", "Phnom Penh"),
    ("chbar ampov", "Phnom Penh"),
    ("daun penh", "Phnom Penh"),
    ("prampi makara", "Phnom Penh"),
    ("boeng keng kang", "Phnom Penh"),
    ("bkk", "Phnom Penh"),
    ("chroy changvar", "Phnom Penh"),
    ("russey keo", "Phnom Penh"),
    ("prek pnov", "Phnom Penh"),
    ("dangkao", "Phnom Penh"),
    ("kamboul", "Phnom Penh"),
    ("porsenchey", "Phnom Penh"),
    ("sihanoukville", "Sihanoukville"),
    ("sihanouk ville", "Sihanoukville"),
    ("preah sihanouk", "Sihanoukville"),
    ("sihanouk", "Sihanoukville"),
    ("siem reap", "Siem Reap"),
    ("siemreap", "Siem Reap"),
    ("banteay meanchey", "Banteay Meanchey"),
    ("poipet", "Banteay Meanchey"),
    ("sisophon", "Banteay Meanchey"),
    ("battambang", "Battambang"),
    ("kampong cham", "Kampong Cham"),
    ("kampong chhnang", "Kampong Chhnang"),
    ("kampong speu", "Kampong Speu"),
    ("kampong thom", "Kampong Thom"),
    ("kampot", "Kampot"),
    ("kandal", "Kandal"),
    ("takhmao", "Kandal"),
    ("preaek hour", "Kandal"),
    ("kep", "Kep"),
    ("koh kong", "Koh Kong"),
    ("kratie", "Kratie"),
    ("mondulkiri", "Mondulkiri"),
    ("mondul kiri", "Mondulkiri"),
    ("oddar meanchey", "Oddar Meanchey"),
    ("oudor meanchey", "Oddar Meanchey"),
    ("otdar meanchey", "Oddar Meanchey"),
    ("pailin", "Pailin"),
    ("preah vihear", "Preah Vihear"),
    ("prey veng", "Prey Veng"),
    ("pursat", "Pursat"),
    ("ratanakiri", "Ratanakiri"),
    ("rotanakiri", "Ratanakiri"),
    ("stung treng", "Stung Treng"),
    ("svay rieng", "Svay Rieng"),
    ("takeo", "Takeo"),
    ("tbong khmum", "Tbong Khmum"),
    ("tboung khmum", "Tbong Khmum"),
]
REMOTE_LOCATION = "Remote, Cambodia"
MULTIPLE_LOCATION = "Multiple provinces, Cambodia"
DEFAULT_LOCATION = "Cambodia"

# Skill dictionary: canonical skill and its regular expressions, in dictionary
# order, matched case-insensitively.  `\b` means a word edge: the text edge or a
# character that is not a letter, digit or underscore (see functions.skills).
SKILL_PATTERNS: list[tuple[str, list[str]]] = [
    ("Communication", [r"\bcommunication\b", r"\bpresentation\b", r"\bpresent\b", r"\bstakeholder\b"]),
    ("English", [r"\benglish\b"]),
    ("Khmer", [r"\bkhmer\b"]),
    ("Microsoft Office", [r"\bmicrosoft office\b", r"\bms office\b", r"\bword\b", r"\bpowerpoint\b"]),
    ("Excel", [r"\bexcel\b", r"\bspreadsheet\b"]),
    ("Customer Service", [r"\bcustomer service\b", r"\bcustomer support\b", r"\bguest service\b"]),
    ("Sales", [r"\bsales\b", r"\blead generation\b", r"\bbusiness development\b"]),
    ("Digital Marketing", [r"\bdigital marketing\b", r"\bsocial media\b", r"\bgoogle analytics\b", r"\bseo\b"]),
    ("Accounting", [r"\baccounting\b", r"\bbookkeeping\b", r"\btax\b", r"\bmonthly closing\b"]),
    ("Finance", [r"\bfinance\b", r"\bfinancial\b", r"\bbudget\b"]),
    ("QuickBooks", [r"\bquickbooks\b"]),
    ("CRM", [r"\bcrm\b"]),
    ("Leadership", [r"\bleadership\b", r"\bteam supervision\b", r"\bsupervis", r"\bmanagement\b"]),
    ("Problem Solving", [r"\bproblem solving\b", r"\btroubleshooting\b"]),
    ("Project Management", [r"\bproject management\b", r"\bproject planning\b", r"\bproject coordinator\b"]),
    ("Procurement", [r"\bprocurement\b", r"\bpurchase order\b", r"\bvendor sourcing\b"]),
    ("Logistics", [r"\blogistics\b", r"\bshipment\b", r"\bwarehouse\b", r"\binventory\b"]),
    ("Teaching", [r"\bteaching\b", r"\bteacher\b", r"\blesson planning\b", r"\bclassroom\b"]),
    ("Graphic Design", [r"\bgraphic design\b", r"\bdesigner\b", r"\bphotoshop\b", r"\billustrator\b"]),
    ("Adobe Photoshop", [r"\bphotoshop\b"]),
    ("Adobe Illustrator", [r"\billustrator\b"]),
    ("Reporting", [r"\breporting\b", r"\breports\b", r"\breport writing\b"]),
    ("Data Collection", [r"\bdata collection\b", r"\bsurvey\b", r"\bmonitoring data\b"]),
    ("Python", [r"\bpython\b"]),
    ("SQL", [r"\bsql\b", r"\bquery\b", r"\bqueries\b"]),
    ("Power BI", [r"\bpower\s*bi\b", r"\bpowerbi\b"]),
    ("Tableau", [r"\btableau\b"]),
    ("Statistics", [r"\bstatistics\b", r"\bstatistical\b"]),
    ("Data Visualization", [r"\bdata visualization\b", r"\bdata visualisation\b", r"\bdashboard\b", r"\bdashboards\b"]),
    ("Data Cleaning", [r"\bdata cleaning\b", r"\bclean data\b", r"\bclean datasets\b"]),
    ("Machine Learning", [r"\bmachine learning\b", r"\bml\b"]),
    ("Git", [r"\bgit\b", r"\bgithub\b", r"\bgitlab\b"]),
    ("JavaScript", [r"\bjavascript\b", r"\bjs\b"]),
    ("API Development", [r"\bapi\b", r"\bapis\b"]),
    ("Network Support", [r"\bnetwork\b", r"\bwindows\b", r"\bmicrosoft 365\b", r"\bhardware\b"]),
]
SKILL_NAMES: list[str] = [name for name, _ in SKILL_PATTERNS]

# The warehouse seeds its skill dimension with the dictionary's skills, ids 1-35
# in dictionary order.
SEED_SKILLS: list[str] = list(SKILL_NAMES)

# Title words restored to upper case after title-casing.
TITLE_ACRONYMS: list[tuple[str, str]] = [
    ("Hr", "HR"),
    ("It", "IT"),
    ("Ui", "UI"),
    ("Ux", "UX"),
    ("Seo", "SEO"),
    ("Cfo", "CFO"),
    ("Ceo", "CEO"),
]

# Listing-card filters: navigation phrases that disqualify a title, places that
# mark a card as foreign, and local places a strict board requires.
REJECT_TITLE_PHRASES: list[str] = [
    "login",
    "register",
    "privacy policy",
    "terms",
    "contact us",
    "download",
    "follow",
    "job seeker",
    "employer",
    "search",
    "home",
    "about us",
    "useful information",
]
FOREIGN_LOCATION_PHRASES: list[str] = [
    "united states",
    "remote, us",
    " ny,",
    " ca,",
    " tx,",
    " fl,",
    " nj,",
    " nc,",
    " minnesota",
    "california",
    "new york",
    "chicago",
    "houston",
    "milwaukee",
    "rochester",
]
LOCAL_LOCATION_PHRASES: list[str] = [
    "cambodia",
    "phnom penh",
    "siem reap",
    "battambang",
    "sihanouk",
    "kampot",
    "kandal",
    "takeo",
    "kampong",
    "remote, cambodia",
]

# Salary phrases searched in card text when a card has no salary field; the
# first pattern that matches anywhere wins (pattern order beats position).
CARD_SALARY_PATTERNS: list[str] = [
    r"\$\s?\d[\d,]*(?:\s?[-+]\s?\$?\s?\d[\d,]*)?(?:\s?(?:per month|/month|monthly))?",
    r"USD\s?\d[\d,]*(?:\s?[-+]\s?\d[\d,]*)?",
    r"KHR\s?\d[\d,]*(?:\s?[-+]\s?\d[\d,]*)?",
]

# URL endings and fragments that mark a category or landing page rather than a
# job detail page, for the listing quality gate.
NON_DETAIL_URL_FRAGMENTS: list[str] = ["c-jobs-"]
NON_DETAIL_URL_SUFFIXES: list[str] = ["/default.aspx", "/a/job", "/a/jobwanted", "/a/adviser"]

# Quality gate thresholds for one listing page.
GATE_MIN_CARDS = 5
GATE_MIN_COMPANY_OR_SALARY_SHARE = 0.35
GATE_MIN_DETAIL_URL_SHARE = 0.5
CARDS_PER_PAGE = 50
CARD_TEXT_LIMIT = 600
