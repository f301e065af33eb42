"""Pages whose authors leave out tags, and text in drawings and formulas."""

import time

import pytest

from staffline.llm.page_text import page_text


@pytest.mark.parametrize("html, text", [
    ("<head><title>T</title><p>Text", "Text"),
    ("<html><head><meta charset=utf-8>\n<title>T</title>\nText <b>more</b>", "Text more"),
    ("<head><noscript><img src=x></noscript><title>T</title></head><body>Text", "Text"),
    ("<p>so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x{=}1</annotation></semantics></math> holds", "so x=1 holds"),
    ("<table><tr><td rowspan=2>A<td>b<tr><td>c<tr><td>d<td>e</table>", "A  b\n   c\nd  e"),
    ("<ol start=3><li>x<li>y<li value=9>z</ol>", "3. x\n4. y\n9. z"),
    ("<svg><title>t</title><defs/><path d='M0'/><text>North</text><text>South</text></svg><p>End", "North South\n\nEnd"),
])
def test_visible_text(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("page", ["<b>{n}</i>", "<i><table><tr><td><b>{n}</i>"])
def test_time_grows_with_the_page(page):
    def seconds(count):
        opened, closed = page.split("{n}")
        html, begin = opened.replace("<b>", "<b>" * count) + closed * count, time.process_time()
        page_text(html)
        return time.process_time() - begin
    # Four times the page; a search through all open tags would take sixteen times as long.
    assert seconds(40_000) < 9 * max(seconds(10_000), 0.02)
