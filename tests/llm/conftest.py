import os
import random

import pytest

#: Extra columns whose names the operators use for their own work or results.
CLASHING = "text_hash string, node string, draws string, mix_shard string, token_ids string, kept string, size string"


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: random prose with copies, near copies, nulls, repeated rows and a very long text."""
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    texts = [prose(rnd.randrange(60, 200)) for _ in range(60)]
    for text in texts[:15]:
        near = text.split(" ")
        near[rnd.randrange(len(near))] = "changed"
        texts += [" ".join(near), text.upper()]
    texts += [None, "", " \n\t ", "one", "One", "two words", "same " * 300, prose(60_000), "Mail a.b@example.org or +1 555 010 9999", "é☃ 日本 ▁ <s>"]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[0], None, None, None), (5, texts[1], None, "s1", 3)]
    extra = CLASHING.count(",") + 1
    return spark.createDataFrame([(*r, *["x"] * extra) for r in rows],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def byte_ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
