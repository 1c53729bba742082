"""Tests for the scans and shuffles in query plans, which determine job cost on large tables."""

import re

import pytest

from claimflow.alerts.aging import open_alerts
from claimflow.alerts.upkeep import backfill_claim_fields
from claimflow.claims.cleaning import clean_lines
from claimflow.claims.diagnoses import (
    add_descriptions,
    merge_descriptions,
    find_claims_missing_descriptions,
)
from claimflow.claims.edits import copy_key
from claimflow.claims.lines import explode_service_lines
from claimflow.defaults import RUN_DATE, TEAM
from claimflow.enrollment.profiles import build_provider_profiles
from claimflow.held_bills.queues import find_bills_to_close
from claimflow.masking.export import CUTOFF_DATE, masked_claims
from claimflow.masking.ledger import audit_ledger
from claimflow.operators.joins import (
    FILTER_WORDS_SETTING,
    left_lookup_join,
    stage_and_measure,
    inner_lookup_join,
)
from claimflow.routing.faxes import route_claims
from claimflow.sources.text_files import parse_key_list
from tests.support import NO_BROADCAST_CONF, to_multiset, settings


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        name for columns in exchange_inputs for name in re.findall(r"(\w+)#", columns)
    }


def test_aging_report_pushes_down_filter_and_prunes_billing_columns(
    sample_warehouse, explain
):
    plan = explain(
        open_alerts(
            sample_warehouse.table("alerts"),
            sample_warehouse.table("billing"),
            TEAM,
            RUN_DATE,
        )
    )
    assert "GreaterThanOrEqual(effective_date,2021-01-22)" in plan
    assert "ReadSchema: struct<pm_sk:bigint,created_at:timestamp_ntz>" in plan
    assert "Window" not in plan


def test_documents_are_parsed_once_and_rewritten_without_shuffle(
    sample_warehouse, explain
):
    warehouse = sample_warehouse
    claims_df = sample_warehouse.table("pre_billing")
    descriptions_df = add_descriptions(
        find_claims_missing_descriptions(claims_df, warehouse.table("customers")),
        warehouse.code_set("icd"),
    )
    for result_df in [
        route_claims(
            claims_df,
            warehouse.table("routing_rules"),
            warehouse.code_set("bad_tax_id"),
        ),
        merge_descriptions(claims_df, descriptions_df),
        copy_key(
            claims_df, parse_key_list(warehouse.inbox("loss_dates")), "from", "to"
        ),
        clean_lines(warehouse.inbox("claims"), warehouse.code_set("zip9")),
        explode_service_lines(claims_df),
    ]:
        plan = explain(result_df)
        assert not get_shuffled_columns(plan) & {"pm_sk", "content", "line", "doc"}
        assert plan.count("from_json") == 1


def test_large_lookups_shuffle_extracted_fields_instead_of_documents(
    spark, sample_warehouse, explain
):
    read_table = sample_warehouse.table
    with settings(spark, NO_BROADCAST_CONF):
        for result_df in [
            backfill_claim_fields(read_table("alerts"), read_table("pre_billing")),
            build_provider_profiles(
                read_table("pre_billing"), read_table("enrollment")
            ),
            find_claims_missing_descriptions(
                read_table("pre_billing"), read_table("customers")
            ),
            audit_ledger(read_table("mask_ledger"), read_table("pre_billing")),
            find_bills_to_close(read_table("raw_bills"), RUN_DATE),
        ]:
            shuffled_columns = get_shuffled_columns(explain(result_df))
            assert shuffled_columns and not shuffled_columns & {"content", "doc"}


def count_shuffled_documents(df) -> int:
    """Execute the query and count the shuffle records written by exchanges that include the `content` column."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        child_total = sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )
        shuffles_documents = node.nodeName() == "Exchange" and "content" in list(
            node.schema().fieldNames()
        )
        return child_total + (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_documents
            else 0
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_large_key_list_prefilters_claims_before_shuffle(
    spark, sample_warehouse, explain
):
    claims_df = sample_warehouse.table("pre_billing")
    keys_df = claims_df.filter("pm_sk % 10 = 0").select("pm_sk")
    with settings(spark, NO_BROADCAST_CONF):
        masked_df = masked_claims(claims_df, keys_df, CUTOFF_DATE)
        assert "GreaterThanOrEqual(created_at" in explain(masked_df)
        for result_df in [
            masked_df,
            copy_key(claims_df, keys_df, "from", "to"),
            inner_lookup_join(claims_df, stage_and_measure(keys_df), ["pm_sk"]),
        ]:
            assert (
                0
                < count_shuffled_documents(result_df)
                <= keys_df.count() + 0.03 * claims_df.count()
            )


def test_saturated_bloom_filter_does_not_change_join_result(spark, sample_warehouse):
    claims_df = sample_warehouse.table("pre_billing").select("pm_sk", "content")
    keys_df = claims_df.filter("pm_sk % 3 = 0").selectExpr("pm_sk", "1 AS mark")
    with settings(spark, NO_BROADCAST_CONF | {FILTER_WORDS_SETTING: "2"}):
        actual = left_lookup_join(
            claims_df, stage_and_measure(keys_df), ["pm_sk"]
        ).collect()
    assert to_multiset(actual) == to_multiset(
        claims_df.join(keys_df, "pm_sk", "left").collect()
    )
