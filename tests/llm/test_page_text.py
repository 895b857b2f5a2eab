"""Main text of made-up pages, and of pages built from known texts."""

from market_movers.llm.page_text import extract_text
from market_movers.llm.page_tree import PageTree

SCHEMA = "page_id long, url string, html string, text string, removed string, host string"


def blocks(html):
    return [text for _, text in PageTree(html).content()]


def test_markup_that_names_its_part():
    html = """<!DOCTYPE html><title>no</title><script>var a = "</p>no";</script><header>no</header>
      <div class="cookie-notice">no</div><div id="sideBar">no</div><form><input value=no>no</form>
      <div class="page with-sidebar"><main><article><header><h1>One &amp;amp; two</h1></header>
      <p><b>Three<br>four &lt;5&nbsp; six<p>se<i>ven</i> <!-- no --><ul><li>eight<li>nine</ul>
      <aside>no</aside><div hidden>no</div></article></main></div>
      <section id="comments"><article>no</article></section><footer>no"""
    assert blocks(html) == ["One &amp; two", "Three four <5 six", "seven", "eight", "nine"]
    assert blocks(None) == blocks("") == blocks("<p></p>") == []
    assert blocks("plain <") == ["plain <"]


def test_deep_and_unclosed_elements():
    assert blocks("<div>" * 3000 + "inside" + "</div>" * 2990 + "after") == ["inside", "after"]
    assert blocks('<a class="menu-comment">no<p>text</p>') == ["text"]
    assert len(PageTree("<x>" * 20000 + "</y>" * 20000).nodes) <= 41


def test_branches_that_repeat_on_a_site_are_removed(spark):
    def page(i, site, text):
        # Nothing here says what is a menu or a notice.
        return (i, f"https://{site}.example/{i}", f"<div class=top><div>Home</div><div>News</div></div>"
                f"<div class=text><h1>Title {i}</h1><p>{text}</p><p>Shared words.</p></div>"
                f"<div class=end>All rights with {site}</div>", "x", "y", "z")
    rows = [page(i, "big", f"Story number {i} is new.") for i in range(40)]
    rows += [page(i, "big", "A story that was copied.") for i in range(40, 60)]
    rows += [page(60, "tiny", "Alone.")]
    rows += [page(i, "mirror", "The same on each page of this site.") for i in range(61, 80)]
    rows += [(80, None, "<p>no host", "", "", ""), (81, "https://big.example/", None, "", "", ""),
             (82, "https://big.example/", "<div class=end>All rights with big</div>", "", "", "")]
    table = spark.createDataFrame(rows + rows[:1], SCHEMA)
    got = extract_text(table).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == 84 and got[0].asDict().keys() == {"page_id", "url", "text"}
    assert all(text[i] == f"Title {i}\n\nStory number {i} is new.\n\nShared words." for i in range(40))
    assert all(text[i] == f"Title {i}\n\nA story that was copied.\n\nShared words." for i in range(40, 60))
    assert "Alone." in text[60] and all("same on each page" in text[i] for i in range(61, 80))
    assert text[80] == "no host" and text[81] == "" and text[82] == "All rights with big"
    assert extract_text(table.limit(0)).count() == 0
