"""Round-trip tests for ARC to WARC conversion. All records, valid and corrupt, are synthetic."""

import gzip
import uuid
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleettrail.llm import archives
from fleettrail.llm.archive_formats import arc_records
from tests.support import collect_column, make_df

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = (
    b"<p>\xff\x00\r\n\r\nhttp://inner.example/ 192.0.2.9 19990101000000 text/html 3\nWARC/1.0\r\n"
    * 3
)


def record(version, url, block, date="19961104142103", kind="text/html"):
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {kind} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        kind="text/plain",
    )


def files(spark, **contents):
    df = make_df(spark, {"path": "string", "content": "binary"}, list(contents.items()))
    return df.withColumn("offset", F.lit("own"))


def convert_archives(spark, folder, **contents):
    archives.convert_arc_to_warc(files(spark, **contents), str(folder))
    return archives.read_warc(
        archives.read_archive_files(spark, str(folder), with_hidden=False)
    )


@pytest.mark.parametrize("version", [1, 2])
def test_conversion_preserves_bytes_and_adds_warc_headers(spark, tmp_path, version):
    members = [
        make_filedesc_record(version),
        record(
            version,
            "http://a.example/two words",
            HTTP + PAGE,
            kind="text/html; charset=x",
        ),
        record(version, "dns:b.example", b"", date="199602301421", kind="text/dns"),
    ]
    content = b"".join(map(gzip.compress, members) if version == 2 else members)
    warcinfo, response, dns_record = (
        convert_archives(spark, tmp_path / "warc", old=content)
        .orderBy("offset")
        .collect()
    )

    assert (warcinfo.headers["warc-type"], warcinfo.headers["content-type"]) == (
        "warcinfo",
        "text/plain",
    )
    assert (
        warcinfo.payload.startswith(b"%d 0 Test" % version)
        and "warc-target-uri" not in warcinfo.headers
    )
    assert (response.http_headers, response.payload) == (HTTP, PAGE)
    assert response.headers == {
        "warc-type": "response",
        "warc-record-id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'old#{len(members[0])}').urn}>",
        "warc-date": "1996-11-04T14:21:03Z",
        "warc-target-uri": "http://a.example/two%20words",
        "warc-ip-address": "192.0.2.1",
        "warc-block-digest": f"sha256:{sha256(HTTP + PAGE).hexdigest()}",
        "warc-payload-digest": f"sha256:{sha256(PAGE).hexdigest()}",
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(HTTP + PAGE)),
    }
    dns_headers = [
        dns_record.headers[field]
        for field in ("warc-type", "content-type", "warc-date")
    ]
    assert dns_headers == ["resource", "text/dns", "1970-01-01T00:00:00Z"]


def test_payload_deduplication_keeps_earliest_capture(spark, tmp_path):
    def make_captures(year):
        payloads = (b"x" * 99, b"y" * 100)
        return [
            record(1, f"http://{year}.example/", HTTP + payload, f"{year}0101000000")
            for payload in payloads
        ]

    years = {"a": 2001, "b": 1999, "c": 2000}
    contents = {
        name: b"".join([make_filedesc_record(1), *make_captures(year)])
        for name, year in years.items()
    }
    records_df = convert_archives(spark, tmp_path / "warc", **contents).selectExpr(
        "*", "left(headers['warc-date'], 4) AS year"
    )
    index_df = (
        archives.build_payload_index(records_df, "year")
        .filter("record_type <> 'warcinfo'")
        .orderBy("payload_bytes", "year")
    )
    assert index_df.select(
        "record_type", "refers_to", "payload_bytes", "digest_matches"
    ).collect() == [
        *[("response", None, 99, True)] * 3,
        ("response", None, 100, True),
        *[("revisit", "1999", 100, True)] * 2,
    ]
    revisits_df = records_df.filter("headers['warc-type'] = 'revisit'")
    assert revisits_df.select("http_headers", "payload").distinct().collect() == [
        (HTTP, b"")
    ]
    assert collect_column(
        archives.build_payload_index(revisits_df), "digest_matches"
    ) == [False, False]


def test_reports_corruption_and_keeps_surrounding_records(spark, tmp_path):
    valid_record = record(1, "http://a.example/", HTTP + b"fine")
    contents = {
        "garbled": make_filedesc_record(1)
        + b"not a header\nnor this 12\n"
        + valid_record,
        "cut": make_filedesc_record(1) + valid_record[:-3],
        "future": make_filedesc_record(3) + valid_record,
        "torn": gzip.compress(make_filedesc_record(1) + valid_record)
        + gzip.compress(valid_record)[:20],
        "empty": b"",
        "null": None,
    }
    records_df = archives.read_arc(files(spark, **contents))
    errors_df = records_df.filter("NOT url <=> 'filedesc://old.arc'").select(
        "path", "problem"
    )
    assert errors_df.orderBy("path", "problem").collect() == [
        ("cut", "truncated"),
        ("future", "unknown version"),
        ("garbled", None),
        ("garbled", "unreadable header"),
        ("torn", None),
        ("torn", "broken compression"),
    ]
    responses_df = convert_archives(spark, tmp_path / "warc", **contents).filter(
        "headers['warc-type'] <> 'warcinfo'"
    )
    recovered_df = responses_df.selectExpr("payload", "headers['warc-truncated']")
    assert recovered_df.orderBy("payload").collect() == [
        (b"fi", "unspecified"),
        (b"fine", None),
        (b"fine", None),
    ]


def make_gzip_members(version, count):
    records = (
        record(version, f"http://{i}.example/", HTTP + PAGE + b"%d" % i)
        for i in range(count)
    )
    return [
        gzip.compress(member, mtime=0)
        for member in (make_filedesc_record(version), *records)
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_corrupt_byte_drops_at_most_one_member_and_loss_is_reported(version):
    content = b"".join(make_gzip_members(version, 3))
    original_blocks = [rec["block"] for rec in arc_records(content)]
    for offset in range(2, len(content)):
        records = list(
            arc_records(
                content[:offset]
                + bytes([content[offset] ^ 0x55])
                + content[offset + 1 :]
            )
        )
        valid_blocks = [rec["block"] for rec in records if not rec["problem"]]
        errors = [rec for rec in records if rec["problem"]]
        assert (
            set(valid_blocks) <= set(original_blocks)
            and len(valid_blocks) >= 3
            and (len(valid_blocks) == 4 or errors)
        ), offset


def test_truncated_single_member_gzip_keeps_leading_records():
    content = gzip.compress(b"".join(map(gzip.decompress, make_gzip_members(1, 100))))
    errors = [rec["problem"] for rec in arc_records(content[:-100])]
    assert errors.count(None) > 50 and errors[-1] == "broken compression"


def test_hidden_file_with_one_bad_checksum_loses_one_record(spark, tmp_path):
    members = make_gzip_members(2, 100)
    members[4] = members[4][:-8] + b"oops" + members[4][-4:]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "_a.arc.gz").write_bytes(b"".join(members))
    (tmp_path / "arc" / "_SUCCESS").write_text("not an archive")

    (error,) = archives.convert_arc_to_warc(
        archives.read_archive_files(spark, f"{tmp_path}/arc"), f"{tmp_path}/warc"
    ).collect()
    assert (
        error.path.endswith("/arc/_a.arc.gz") and error.problem == "broken compression"
    )
    payloads = set(
        collect_column(
            archives.read_warc(archives.read_archive_files(spark, f"{tmp_path}/warc")),
            "payload",
        )
    )
    assert [i for i in range(100) if PAGE + b"%d" % i not in payloads] == [3]


def test_output_is_split_by_size_with_one_gzip_member_per_record(spark, tmp_path):
    blocks = [
        HTTP + bytes([i]) * size for i, size in enumerate([10, 20, 17 * 2**20, 30, 40])
    ]
    content = make_filedesc_record(2) + b"".join(
        record(2, "http://a.example/", block) for block in blocks
    )
    records_df = archives.to_warc_records(archives.read_arc(files(spark, old=content)))
    archives.write_warc(records_df, str(tmp_path / "warc"), file_bytes=1_000)

    output_files = sorted((tmp_path / "warc").glob("*.warc.gz"))
    members = []
    for remaining in (file.read_bytes() for file in output_files):
        while remaining.strip(b"\0"):
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(output_files) == 2 and b"WARC-Type: warcinfo" in members[0]
    assert [member.partition(b"\r\n\r\n")[2] for member in members[1:]] == [
        block + b"\r\n\r\n" for block in blocks
    ]
    assert (
        collect_column(
            archives.read_warc(
                archives.read_archive_files(spark, str(tmp_path / "warc"))
            ),
            "problem",
        )
        == [None] * 6
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archives.build_payload_index(
        convert_archives(spark, tmp_path / "warc")
    ).isEmpty()
