"""First-touch attribution against reference SQL over the stored tables."""

from __future__ import annotations

import datetime as dt

import pytest

from bankpulse.plans import marketing
from tests.oracle import assert_matches


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_attribution_matches_reference_sql(spark, data_root, tables):
    # sf0.1 is included because it is the smallest set with risk-group flags
    # on the horizon days.
    folder = f"{data_root}/{tables}"
    assert_matches(marketing.marketing_attribution_job(spark, folder), folder, marketing.MARKETING_ATTRIBUTION_SQL)


def test_attribution_has_every_measure(spark, data_root):
    report = marketing.marketing_attribution_job(spark, f"{data_root}/sf0.001")
    measures = [c for c in report.columns if c not in marketing.GRAIN + marketing.SPEND_COLUMNS]
    assert len(measures) == 133
    assert len(set(report.columns)) == len(report.columns)


def test_spend_is_matched_by_ad_group_or_else_by_campaign_name(spark):
    day = dt.date(2024, 5, 1)
    types = {"source_campaign_id": "long", "ad_group_ref": "long"}
    schema = ", ".join(["visit_date date", *[f"{c} {types.get(c, 'string')}" for c in marketing.CAMPAIGN_COLUMNS], "traffic int"])

    def row(source, name, campaign, group, traffic):
        known = {"source": source, "campaign_name": name, "source_campaign_id": campaign, "ad_group_ref": group}
        return (day, *[known.get(c) for c in marketing.CAMPAIGN_COLUMNS], traffic)

    report = spark.createDataFrame(
        [
            row("FINDER", "Spring", 1, 11, 1),  # its ad group
            row("FINDER", "Summer", None, None, 2),  # only the name matches
            row("FINDER", "Spring", 1, 12, 3),  # an ad group without spend takes no other's
            row(None, None, None, None, 4),
        ],
        schema,
    )
    spend = spark.createDataFrame(
        [
            (day, "FINDER.COM", "Spring", 1, 11, 10, 1, 5.0),
            (day, "FINDER", "Spring", 1, 11, 10, 1, 5.0),
            (day, "FIN DER.COM", "Summer", 2, 0, 7, 2, 3.0),
        ],
        "date date, source string, campaign_name string, source_campaign_id long, ad_group_id long, "
        "num_impressions long, num_clicks long, spend_amount double",
    )
    got = {r.traffic: (r.num_impressions, r.num_clicks, r.spend_amount) for r in marketing.attach_spend(report, spend).collect()}
    assert got == {1: (20, 2, 10.0), 2: (7, 2, 3.0), 3: (None, None, None), 4: (None, None, None)}
