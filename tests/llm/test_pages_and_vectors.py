"""Page extraction and Hamming search on small rows that are made up here."""

from __future__ import annotations

import random

from ledgerlake.llm import hamming, main_text


def page(k: int) -> tuple[str, str]:
    """A made-up page and its article."""
    pick = random.Random(k)
    lines = [" ".join(pick.choices(["river", "stone", "boats", "evening,", "houses."], k=pick.randint(3, 60))) for _ in range(pick.randint(2, 9))]
    menu = "".join(f'<li><a href="/{x}">item {x}</a></li>' for x in range(pick.randint(3, 8)))
    body = "".join(f"<p>{x.replace(' ', chr(10), 1)} &amp; co</p>" for x in lines[1:])
    html = f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul>{menu}</ul></nav><div class='ad'>Buy now</div><article><h1>{lines[0]}</h1>{body}</article><footer>&copy; someone</footer><script>x='</p>'</script></body></html>"
    return html, "\n".join([lines[0], *(f"{x} & co" for x in lines[1:])])


def test_articles_are_extracted(spark):
    pages = [page(k) for k in range(120)]
    rows = [(k, f"u{k}", html) for k, (html, _) in enumerate(pages)] + [(900, "u", None), (901, None, ""), (902, "u", "<div>" * 3000 + "deep")]
    got = {r["page_id"]: r for r in main_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert sum(got[k]["text"] == text for k, (_, text) in enumerate(pages)) >= 118
    assert got[900]["text"] == got[901]["text"] == "" and got[901]["n_chars"] == 0 and len(got) == len(rows)


def test_text_after_elements_left_open_is_read():
    article = "<article><p>the article</p></article>"
    pages = [
        f"<html><head><title>t</title><meta name=a><body>{article}",
        f"<head><style>p{{}}</style><div>{article}</div>",
        f"<head><title>t</head><body>{article}</body>",
        f"<head><noscript><img src=a><body>{article}",
        f"<body><div><svg><path d=a></div>{article}",
        f"<body><a href=b><svg><g></a>{article}",
        f"<body><svg><path d=a><p></p>{article}",
        f"<body><div><object><div>no</div><canvas>no</div>{article}",
        f"<body><svg><foreignObject><p>no</p></foreignObject></svg><noscript><p>no</p></noscript>{article}",
    ]
    for html in pages:
        nodes = main_text.PageTree(html).nodes
        assert main_text.joined_blocks(nodes, [True] * len(nodes)) == "the article", html


def test_longest_sibling_counts_all_siblings():
    nodes = main_text.PageTree("<div>" + "<p>short</p>" * 70 + f"<p>{'long' * 25}</p></div>").nodes
    column = main_text.features(nodes)[:, main_text.FEATURES.index("longest_sibling")]
    assert abs(column[2] - 0.05) < 1e-6 and abs(column[-2] - 0.05) < 1e-6 and column[-1] == 1


def test_nearest_codes_equal_brute_force(spark):
    pick = random.Random(2)
    vectors = [(k, [pick.gauss(0, 1) for _ in range(32)]) for k in range(150)] + [(k, [0.5] * 32) for k in range(150, 180)] + [(200, None), (201, [1.0]), (None, [1.0] * 32)]
    coded, bits = hamming.binary_codes(spark.createDataFrame(vectors, "vec_id long, embedding array<float>").where("vec_id is not null"))
    codes = {r["vec_id"]: r["code"] for r in coded.collect()}
    items = coded.selectExpr("vec_id id", "code")
    got = {(r["query_id"], r["rank"]): (r["distance"], r["item_id"]) for r in hamming.nearest_codes(items, items.where("id % 50 = 0"), bits, k=5, width=8).collect()}
    want = {}
    for q in (k for k in codes if k % 50 == 0):
        near = sorted((sum((a ^ b).bit_count() for a, b in zip(codes[q], c)), k) for k, c in codes.items() if k != q)
        want |= {(q, n + 1): pair for n, pair in enumerate(near[:5])}
    assert got == want


def test_nearest_vectors_equal_brute_force(spark):
    pick = random.Random(4)
    vectors = [(k, [pick.gauss(0, 1) for _ in range(40)], "x") for k in range(120)] + [(150, None, "x"), (None, [1.0] * 40, "x")]
    table = spark.createDataFrame([*vectors, vectors[0]], "vec_id long, embedding array<float>, distance string")
    rows = [(k, v) for k, v, _ in [*vectors, vectors[0]] if k is not None]
    means = [sum(v[d] for _, v in rows if v) / sum(v is not None for _, v in rows) for d in range(40)]
    codes = {k: [bool(v) and v[d] > means[d] for d in range(40)] for k, v in rows}
    want = {}
    for q in (0, 50, 100, 150):
        near = sorted((sum(a != b for a, b in zip(codes[q], c)), k) for k, c in codes.items() if k != q)
        want |= {(q, n + 1): pair for n, pair in enumerate(near[:10])}
    assert {(r["query_id"], r["rank"]): (r["distance"], r["item_id"]) for r in hamming.nearest_vectors(table).collect()} == want
    assert hamming.nearest_vectors(table.limit(0)).count() == 0
    assert hamming.nearest_vectors(table.where("vec_id in (50, 51)")).count() == 1
