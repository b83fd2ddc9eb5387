"""URL domain extraction for the DataFrame API and Spark SQL."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Captures the domain: everything between the scheme and the next slash, excluding one leading "www.".
LINK_DOMAIN_PATTERN = r"https?://(?:www\.)?([^/]+)"


def link_domain(url: Column | str = "url") -> Column:
    """The linked site with its case and port kept; null if ``url`` holds no web address."""
    return F.get(F.regexp_extract_all(url, F.lit(LINK_DOMAIN_PATTERN), 1), 0)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``extract_domain(url)`` callable from SQL. Catalyst inlines it, so it costs no more than its body."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION extract_domain(url STRING) RETURNS STRING "
        f"RETURN get(regexp_extract_all(url, r'{LINK_DOMAIN_PATTERN}', 1), 0)"
    )
