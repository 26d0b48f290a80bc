"""Long texts of assignments take time in proportion to their length. All names and values are made up for the test."""

import time

import pytest

from logtide.llm.secret_scan import secret_spans

CHAIN = 'n0 = "Xk29fjs83hsAB"\n' + "".join(f"n{k + 1} = n{k}\n" for k in range(20_000))
TEXTS = {
    "base": ("password=Xk29fjs83hsAB9x\n" * 42_000, 42_000),
    "literals": ("".join(f'db_pwd{k} = "Xk29fjs83h{k}"\n' for k in range(30_000)), 30_000),
    "chain": (CHAIN + "password = n20000\n", 1),
    "harmless chain": (CHAIN, 0),
    "circle": (CHAIN + "n0 = n20000\npassword = n7\n", 1),
}


@pytest.mark.parametrize("name", TEXTS)
def test_long_text(name):
    text, findings = TEXTS[name]
    start = time.perf_counter()
    assert len(secret_spans(text)) == findings
    assert time.perf_counter() - start < 5
