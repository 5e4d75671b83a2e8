"""Tests for the live API client, using a fake API that needs no network access."""

import json
import time
import urllib.error
import urllib.request

import pytest
from chatterlake.sources.http import HttpClient, http_get
from tests.support import to_multiset


def test_concurrency_is_bounded_and_responses_are_materialized(spark):
    def transport(request, timeout):
        start_time = time.time()
        time.sleep(0.02)
        return 200, json.dumps([start_time, time.time(), timeout])

    requests = spark.range(120).selectExpr("CAST(id AS string) AS url")
    responses = HttpClient(tasks=2, threads=3, transport=transport).get(requests)
    calls = [json.loads(row.body) for row in responses.collect()]
    in_flight = [
        sum(other[0] <= call[0] < other[1] for other in calls) for call in calls
    ]
    assert 1 < max(in_flight) <= 6 and {call[2] for call in calls} == {5.0}
    assert to_multiset(responses) == to_multiset(responses)


def test_each_batch_reads_only_its_requests_and_restart_skips_completed_batches(
    spark, lake, monkeypatch
):
    def make_client(body):
        return HttpClient(
            tasks=2, requests_per_task=10, transport=lambda *_: (200, body)
        )

    files_read, original_ask = [], HttpClient._ask

    def fail_on_third_batch(self, requests):
        files_read.append(requests.inputFiles())
        if len(files_read) == 3:
            raise OSError("power cut")
        return original_ask(self, requests)

    monkeypatch.setattr(HttpClient, "_ask", fail_on_third_batch)
    requests = spark.range(80).selectExpr("string(id) AS url")
    journal = lake.lookups("run=1")
    with pytest.raises(OSError, match="power cut"):
        make_client("first").get(requests, journal)
    responses = make_client("second").get(requests.repartition(3), journal)

    batches = [to_multiset(spark.read.parquet(*files)) for files in files_read]
    assert len(batches) == 5 and batches[2] == batches[3]
    assert (
        to_multiset(responses.filter("body = 'first'").select("url"))
        == batches[0] + batches[1]
    )
    assert (
        to_multiset(responses.filter("body = 'second'").select("url"))
        == batches[3] + batches[4]
    )
    assert to_multiset(responses.select("url")) == to_multiset(requests)
    subset_responses = make_client("third").get(requests.filter("url = '7'"), journal)
    assert to_multiset(subset_responses) == to_multiset([("7", 200, "third")])


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError("url", 429, "slow down", None, None), 429),
        (urllib.error.URLError("no route"), None),
        (TimeoutError(), None),
    ],
)
def test_failed_requests_return_status_instead_of_raising(monkeypatch, error, status):
    def raise_error(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert http_get({"url": "https://api.test"}, 5) == (status, None)


def test_response_bodies_are_decoded_as_utf8(tmp_path):
    (tmp_path / "1.json").write_text('{"by": "é"}', encoding="utf-8")
    assert http_get({"url": (tmp_path / "1.json").as_uri()}, 5)[1] == '{"by": "é"}'
