"""Page text and vector links. All pages and vectors are made up for the tests."""

import numpy as np

from replika.llm import embedding_links
from replika.llm.page_text import extract_text, main_text

LONG = "A long paragraph of the article, with quite enough words in it to make the text surge here."


def test_marked_article_without_its_surroundings():
    page = ("<nav>Menu</nav><article><h1>T</h1><p>A &amp; B<br>c<script>x('</p>')</script><aside>no</aside>"
            "<p>d</p><div class='comments'><p>reader</p></div></article><footer>f</footer>")
    assert main_text(page) == "T\n\nA & B c\n\nd"


def test_unmarked_article_lies_between_surge_and_dive():
    page = f"<ul><li><a>One</a><li><a>Two</a></ul><div><h2>Head</h2><p>{LONG}<p>Short.</div><div class=ad>Buy</div>"
    assert main_text(page) == f"Head\n\n{LONG}\n\nShort."


def test_article_beside_a_marked_teaser():
    page = f"<div><h1>Head</h1><p>{LONG}<p>{LONG}</div><article class='card'><p>Read this too</article>"
    assert main_text(page) == f"Head\n\n{LONG}\n\n{LONG}"


def test_short_unmarked_article():
    assert main_text("<nav>Menu</nav><div><h1>Closed</h1><p>Back on Monday.</div>") == "Closed\n\nBack on Monday."


def test_article_in_a_part_named_after_its_sidebar():
    page = f"<div class='layout with-sidebar'><div class='sidebar'>{LONG}</div><article><p>{LONG}<p>End.</article></div>"
    assert main_text(page) == f"{LONG}\n\nEnd."
    page = f"<div class='layout with-sidebar'><div><h1>Head</h1><p>{LONG}</div><div class='sidebar'>Popular</div></div>"
    assert main_text(page) == f"Head\n\n{LONG}"


def test_title_in_the_header_of_a_post():
    page = f"<article><div class='post-header'><h1>Title</h1></div><p>{LONG}</article><div class='page header'>Site</div>"
    assert main_text(page) == f"Title\n\n{LONG}"


def test_short_paragraph_after_a_list_of_links():
    links = "".join(f"<li><a href='{i}'>Source {i}</a>" for i in range(5))
    page = f"<nav>Menu</nav><div><p>{LONG}<ul>{links}</ul><p>Thanks to all.</div><div class='ad'>Buy</div><p>Imprint"
    assert main_text(page).startswith(LONG) and main_text(page).endswith("Thanks to all.")


def test_only_the_article_with_most_text_is_kept():
    page = f"<main><article><h1>Head</h1><p>{LONG}</article><article class='card'><p>Read this too.</article></main>"
    assert main_text(page) == f"Head\n\n{LONG}"


def test_clashing_columns_stay_with_their_page(spark):
    pages = spark.createDataFrame([(1, "<p>a", "t", "r")], "page_id long, html string, text string, row string")
    assert [(r.text, r.row.text, r.row.row) for r in extract_text(pages).collect()] == [("a", "t", "r")]


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "<article>" + "<p>x" * 30000)], "page_id long, html string")
    got = {r.row.page_id: r.text for r in extract_text(pages).collect()}
    assert got[1] == got[2] == got[3] == "" and got[4].count("x") == 30000


def test_vector_links_match_all_pairs(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(12, 24))
    vectors = [base[i % 12] + pick.normal(size=24) * 0.03 * (i > 11) for i in range(150)]
    rows = [(i, [float(x) for x in v], i % 12 % 3) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[5][1], rows[5][2]) for i in range(20)]
    odd = [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, [None] * 24, 1), (304, rows[0][1], None), (305, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    x = np.array([r[1] for r in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels[None, :])
    got = {r.vec_id: r for r in embedding_links.near_vectors(frame).collect()}
    assert [got[r[0]].n_links for r in rows] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(300, 306))
    for i, row in enumerate(near):
        assert {got[rows[j][0]].component_id for j in np.flatnonzero(row)} == {got[rows[i][0]].component_id}
    assert embedding_links.near_vectors(frame.limit(0)).count() == 0
