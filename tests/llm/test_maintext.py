"""Main text of odd pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from gamelake.llm.maintext import main_text

PROSE = "A paragraph of the article, with enough words in it to count as running text on any page. " * 2
PROSE = PROSE.strip()


@pytest.mark.parametrize("odd", ["<![x]>", "<![", "<![if !IE]>", "<![endif]-->", "<!>", "<!x", "</>", "<![CDATA[cut]]>", "<?php echo 1 ?>", "<!DOCTYPE html [<!ENTITY a 'b'>]>"])
def test_malformed_declarations_do_not_stop_a_page(odd):
    found = main_text(f"<article><p>{PROSE}</p>{odd}<p>Last words.</p></article>")
    assert found.startswith(PROSE)
    if odd.endswith(">") and "[<" not in odd:
        assert found.endswith("Last words.")
    assert main_text(odd + f"<article><p>{PROSE}</p></article>") is not None


def test_deep_nesting_and_stray_end_tags_take_linear_time():
    began = time.process_time()
    assert main_text("<div>" * 20_000 + PROSE + "</span>" * 20_000 + "</div>" * 20_000) == PROSE
    assert main_text("<b><div>" * 20_000 + PROSE) == PROSE
    assert time.process_time() - began < 3


@pytest.mark.parametrize("name", ["id=search", "id=search-engines", "id=sharing", "id=advertising", "class=menu", "id=navigation"])
@pytest.mark.parametrize("element", ["section", "table"])
def test_sections_about_marked_words_belong_to_the_article(name, element):
    part = f"<{element} {name}><tr><td>Short words.</td></tr></{element}>"
    page = f"<article><h1>Title</h1><p>{PROSE}</p>{part}<div class=share><a href=/>Share this</a> <a href=/>Send</a></div><p>End.</p></article>"
    assert main_text(page) == f"Title\n{PROSE}\nShort words.\nEnd."


def test_adverts_and_comments_in_articles_go():
    page = f"<article><p>{PROSE}</p><div class=ad>Buy this now.</div><section id=comments><p>{PROSE} Said a reader.</p></section></article>"
    assert main_text(page) == PROSE


def test_formulas_stay():
    page = f"<article><p>{PROSE}<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> be.</article>"
    assert main_text(page) == f"{PROSE}\nLet x=2 be."


def test_short_last_paragraph_in_an_element_of_its_own():
    page = f"<body><div><a href=/>Home</a></div><div><h1>Title</h1><p>{PROSE}</p></div><div><p>The end.</p></div><div>© 2020 Us. All rights reserved.</div></body>"
    assert main_text(page) == f"Title\n{PROSE}\nThe end."
