"""Text, export and integrity jobs against their plain-SQL statements (sf0.01)."""

from __future__ import annotations

import pytest

from logscope.plans import integrity, text



def test_bad_totals_are_counted(spark, sf_dir, duck):
    from pyspark.sql import Observation

    obs = Observation("totals")
    text.top_three_clients_job(spark, sf_dir, observation=obs)
    want = duck.execute(r"""
        WITH toks AS (SELECT regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') AS tk FROM totals_lines)
        SELECT count(*) FROM toks
        WHERE len(tk) >= 2 AND NOT (regexp_full_match(tk[2], '[+-]?[0-9]+') AND TRY_CAST(tk[2] AS BIGINT) IS NOT NULL)
    """).fetchall()[0][0]
    assert want > 0 and obs.get["bad_totals"] == want
