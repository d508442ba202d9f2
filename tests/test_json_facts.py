import json
import tracemalloc

import pyarrow as pa
from spillway.functions.lenient_json import is_lenient_object


def test_lenient_allowances():
    assert is_lenient_object("{'a':1}")
    assert is_lenient_object("{a:1, $b_2: 'x'}")
    assert is_lenient_object('{"a":[1,2,],}')
    assert is_lenient_object('{"a":1} trailing text')
    assert not is_lenient_object("")
    assert not is_lenient_object("[1]")
    assert not is_lenient_object('{"a":')
    assert not is_lenient_object("{a:1, a:2}")
    assert not is_lenient_object('{"a":,}')
