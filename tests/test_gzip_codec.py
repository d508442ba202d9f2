import gzip
import tracemalloc
import zlib

import pyarrow as pa

from spillway.functions.gzip_codec import inflate_members, inflate_udf


def gz(data: bytes) -> bytes:
    return gzip.compress(data, mtime=0)


def test_plain_member():
    assert inflate_members(gz(b'{"a":1}')) == ("ok", b'{"a":1}', 1, False)


def test_members_are_joined_in_order():
    status, body, members, trailing = inflate_members(gz(b"ab") + gz(b"cd"))
    assert (status, body, members, trailing) == ("ok", b"abcd", 2, False)


def test_junk_after_trailer_is_ignored():
    assert inflate_members(gz(b"ab") + b"junk") == ("ok", b"ab", 1, True)


def test_truncated_next_member_is_corrupt():
    second = gz(b"cd")
    assert inflate_members(gz(b"ab") + second[:8])[0] == "corrupt_gzip"


def test_empty_truncated_and_bad_checksum_are_corrupt():
    data = gz(b"hello world")
    assert inflate_members(b"")[0] == "corrupt_gzip"
    assert inflate_members(b'{"a":1}')[0] == "corrupt_gzip"
    assert inflate_members(data[:-5])[0] == "corrupt_gzip"
    bad_crc = data[:-8] + bytes([data[-8] ^ 0xFF]) + data[-7:]
    assert inflate_members(bad_crc)[0] == "corrupt_gzip"


def test_size_limit_stops_inflation():
    data = gz(b"x" * 10_000)
    assert inflate_members(data, max_bytes=100)[:2] == ("payload_too_large", None)
    assert inflate_members(data, max_bytes=10_000)[0] == "ok"


def test_raw_deflate_is_not_gzip():
    assert inflate_members(zlib.compress(b"abc"))[0] == "corrupt_gzip"


def test_a_batch_is_inflated_in_small_portions():
    # made-up payloads of 20,000 bytes each
    payloads = pa.array([gz(b"x" * 20_000)] * 4_000 + [None, b"no gzip"], pa.binary())
    tracemalloc.start()
    found = inflate_udf().func(payloads)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[3_999].as_py() == {"status": "ok", "body": b"x" * 20_000, "members": 1, "trailing": False}
    assert [found[i]["status"].as_py() for i in (4_000, 4_001)] == [None, "corrupt_gzip"]
    assert peak < 20_000_000
