"""jobmart: a Spark engine for job-posting data.

It turns stored listing pages or scraped rows into cleaned, deduplicated,
skill-tagged postings, maintains a jobs/skills star schema and computes the
demand, salary and hiring summaries that BI dashboards read.
"""

__version__ = "0.1.0"
