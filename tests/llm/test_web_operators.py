"""URL rules, chats and web archives on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from tarmac.llm.chat import format_chats, parse_chat
from tarmac.llm.url_rules import judge_urls
from tarmac.llm.warc import assemble, payload_digest, read_archives, write_archives


def test_the_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("b.org", "/x", "block"), ("b.org", "/x/y", "allow"), ("a.b.org", "/", "block"), ("c", None, "block"), (None, "/", "block")]
    urls = ["http://b.org/x/1", "http://B.ORG/x/y?q", "http://a.b.org/z", "http://q.a.b.org/x/yz", "http://bb.org/x", "http://b.org", "http://c#f", "http://org/", "b.org/x", None, "", "http://b.org/x/1", "://", "http://a..org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "id long, url string").withColumns({"rule": F.lit("clash"), "key": F.lit(1)})
    out = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).orderBy("id").collect()

    def expected(host, path):
        fit = [(len(h + (p or "")), h + (p or ""), v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
        return max(fit)[1:] if fit else (None, "allow")

    assert len(out) == len(urls)
    assert [(r.rule, r.verdict) for r in out] == [expected(r.host, r.path) for r in out]
    assert (out[1].host, out[1].path, out[8].host, out[9].path) == ("b.org", "/x/y", "", "")


def test_chats_are_read_back(spark):
    # made-up turns that quote the format's own control strings
    turns = [(1, 0, "user", "<|end|><|start|>user<|text|>"), (1, 1, "assistant", "a\\<|b\\"), (1, 2, None, None), (1, 2, None, None), (1, None, "x<|text|>", "<"), (2, 0, "assistant", ""), (None, 1, "user", "\\n")]
    out = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in out.withColumn("turns", parse_chat(F.col("formatted"))).collect()}
    assert all(r.identical for r in rows.values())
    assert [tuple(t) for t in rows[1].turns] == [("x<|text|>", "<"), ("user", "<|end|><|start|>user<|text|>"), ("assistant", "a\\<|b\\"), ("", ""), ("", "")]
    assert [s.text for s in rows[1].segments if s.in_loss] == ["a\\\\<\\|b\\\\"]


def test_archives_round_trip(spark, tmp_path):
    payloads = [b"one", b"", None, b"one", b"WARC/1.1\r\nWARC-Type: response\r\n\r\nx\r\n\r\nWARC/1.1\r\n", b"\r\n\r\n", "é\r\n\r\n".encode() * 50]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nx" if i else None, p) for i, p in enumerate(payloads)], "capture_id long, url string, payload binary")
    path = str(tmp_path / "archives")
    write_archives(pages.repartition(3), path)
    rows = assemble(read_archives(spark, path)).withColumn("digest", payload_digest(F.col("response.payload"))).collect()
    by_id = {int(bytes(r.metadata.payload).split()[1]): r for r in rows}
    assert sorted(by_id) == list(range(len(payloads))) and all(r.request for r in rows)
    assert [by_id[i].response.type for i in range(len(payloads))] == ["response", "response", "revisit", "revisit", "response", "response", "response"]
    for i in (0, 1, 4, 5, 6):
        assert bytes(by_id[i].response.payload) == payloads[i]
        assert by_id[i].digest == base64.b32encode(hashlib.sha1(payloads[i]).digest()).decode()
    assert by_id[3].response.refers_to == by_id[0].capture_key
