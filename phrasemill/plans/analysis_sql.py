"""DuckDB reference query for the part of ``plans.analysis`` that can be expressed in SQL."""

from phrasemill.plans.clouds_sql import word_cloud_sql
from phrasemill.plans.words_sql import HEADLINE_WORDS

HEADLINE_CLOUD = word_cloud_sql(
    HEADLINE_WORDS, "{'date': publish_date, 'id': headline_id}", chained=True
)
