"""Reference models for Markdown page processing, using Python regular expressions and character offsets."""

import re
from collections import Counter, defaultdict
from urllib.parse import quote, unquote

import regex

from tests.models.common import ascii_lower, trim
from tests.support.tables import load

# Patterns for Markdown links, code and math formulas.
LINK_PATTERN = r"\]\(<?([^)\n]+?)>?\)"
FENCED_CODE_PATTERN = (
    r"(?<![^\n])([\x20\t]*)(`{3,}|~{3,})[^\n]*\n[\s\S]*?\n\1\2(?![^\n])"
)
INLINE_CODE_PATTERN = r"(`+)[\s\S]*?\1"
FORMULA_PATTERN = r"(^|[^\\])\$\$([\s\S]*?)\$\$|(^|[^\\])\$([^\n$]+?)\$"

_SOURCE_EXTENSIONS = (
    ".cs",
    ".csproj",
    ".slnx",
    ".sql",
    ".txt",
    ".ps1",
    ".sh",
    ".yml",
    ".yaml",
    ".json",
    ".xml",
)
_SOURCE_EXTENSIONS += ("/dockerfile", "/apt-install-retry")


def rewrite_source_links(data_dir):
    return [(page.file_id, *_rewrite_links(page)) for page in _load_pages(data_dir)]


def publish_site_pages(data_dir):
    for page in _load_pages(data_dir):
        text, _ = _rewrite_links(page)
        formulas = _find_formulas(text)
        for formula_no, match in reversed(list(enumerate(formulas))):
            text = f"{text[: max(match.end(1), match.end(3))]}MATH{formula_no}TOKEN{text[match.end() :]}"
        yield page.site, page.snapshot_no, page.file_path, text, len(formulas)


def broken_links(data_dir):
    existing_files = {
        (file.site, file.snapshot_no, file.file_path)
        for file in load(data_dir, "site_files")
    }
    for page in _load_pages(data_dir):
        for link_no, target, path in _iter_internal_links(page):
            path = "docs/home.md" if path == "" else path
            if path is None or not any(
                (page.site, page.snapshot_no, path + suffix) in existing_files
                for suffix in ("", ".md")
            ):
                yield page.file_id, link_no, target, path


def reachable_pages(data_dir):
    pages = {
        (page.site, page.snapshot_no, page.file_path): page
        for page in _load_pages(data_dir)
    }
    queue = [
        key for key in pages if key[2].endswith(("docs/home.md", "docs/_sidebar.md"))
    ]
    depths = dict.fromkeys(queue, 0)
    for key in queue:
        for _, _, path in _iter_internal_links(pages[key]):
            if (destination := (*key[:2], path)) in pages and destination not in depths:
                depths[destination] = depths[key] + 1
                queue.append(destination)
    return [
        (page.file_id, page.site, page.file_path, depths.get(key))
        for key, page in pages.items()
    ]


def extract_code(data_dir):
    for page in _load_pages(data_dir):
        body = page.body
        blocks = [
            ("fenced", trim(body[match.end(2) :].partition("\n")[0]) or None, match[0])
            for match in re.finditer(FENCED_CODE_PATTERN, body)
        ]
        spans = [
            ("inline", None, body[match.start() : match.end()])
            for match in re.finditer(
                INLINE_CODE_PATTERN, _mask_matches(body, FENCED_CODE_PATTERN)
            )
        ]
        yield from (
            (page.file_id, code_no, *code)
            for code_no, code in enumerate(blocks + spans)
        )


def extract_math(data_dir):
    for page in _load_pages(data_dir):
        for formula_no, match in enumerate(_find_formulas(page.body)):
            is_display = match[2] is not None
            yield page.file_id, formula_no, is_display, trim(
                page.body[slice(*match.span(2 if is_display else 4))]
            )


def split_sections(data_dir):
    for page in _load_pages(data_dir):
        sections = _split_into_sections(page.body)
        for section_no, (level, title, text) in enumerate(sections):
            parent_no = next(
                (i for i in range(section_no - 1, 0, -1) if sections[i][0] < level),
                None,
            )
            if section_no or text:
                yield page.file_id, section_no, level, title, text, parent_no, 1 <= level <= 4


def build_search_index(data_dir):
    for page in _load_pages(data_dir):
        for section_no, (_, title, text) in enumerate(_split_into_sections(page.body)):
            title_counts, body_counts = _count_terms(title or ""), _count_terms(text)
            yield from (
                (page.file_id, section_no, term, title_counts[term], body_counts[term])
                for term in title_counts | body_counts
            )


def search_documents(data_dir):
    sites = {
        page.file_id: page.site
        for page in _load_pages(data_dir)
        if page.snapshot_no == 2
    }
    scores = defaultdict(Counter)
    for file_id, section_no, term, title_hits, body_hits in build_search_index(
        data_dir
    ):
        for query in ("cache", "retry index"):
            if file_id in sites and term in query.split():
                scores[sites[file_id], query][file_id, section_no] += (
                    3 * title_hits + body_hits
                )
    for key, section_scores in scores.items():
        top_sections = sorted(
            section_scores, key=lambda section: (-section_scores[section], section)
        )[:10]
        yield from (
            (*key, hit_no, *section, section_scores[section])
            for hit_no, section in enumerate(top_sections, 1)
        )


def search_stored_index(data_dir):
    return search_documents(data_dir)


def _load_pages(data_dir):
    return [
        file for file in load(data_dir, "site_files") if file.file_path.endswith(".md")
    ]


def _get_link_target(match):
    return trim(match[1]).removeprefix("<").removesuffix(">")


def _resolve_path(page, path):
    if re.search("%(?![0-9a-fA-F]{2})", path):
        return None
    try:
        path = unquote(path, errors="strict")
    except UnicodeDecodeError:
        return None
    segments = []
    for segment in (
        [] if path.startswith("/") else page.file_path.split("/")[:-1]
    ) + path.split("/"):
        if segment not in ("", "."):
            segments = segments[:-1] if segment == ".." else [*segments, segment]
    return "/".join(segments)


def _iter_internal_links(page):
    for link_no, target in enumerate(
        map(_get_link_target, re.finditer(LINK_PATTERN, page.body)), 1
    ):
        if (path := target.partition("#")[0]) and not re.match("[A-Za-z]+:", path):
            yield link_no, target, _resolve_path(page, path)


def _rewrite_links(page):
    rewritten = []

    def rewrite(match):
        path, fragment, *_ = (_get_link_target(match) + "#").split("#")
        lower_path = ascii_lower(path)
        resolved_path = _resolve_path(page, path)
        is_source = lower_path.endswith(
            _SOURCE_EXTENSIONS
        ) and not lower_path.startswith(("http:", "https:", "mailto:"))
        if not is_source or resolved_path is None:
            return match[0]
        rewritten.append(match)
        return (
            "](https://source.example/"
            + quote(resolved_path, safe="/!*'()")
            + (fragment and f"#{fragment}")
            + ")"
        )

    return re.sub(LINK_PATTERN, rewrite, page.body), len(rewritten)


def _mask_matches(text, pattern):
    return re.sub(pattern, lambda match: "x" * len(match[0]), text)


def _find_formulas(text):
    return list(
        re.finditer(
            FORMULA_PATTERN,
            _mask_matches(
                _mask_matches(text, FENCED_CODE_PATTERN), INLINE_CODE_PATTERN
            ),
        )
    )


def _split_into_sections(body):
    text = body.removeprefix("\ufeff").replace("\r\n", "\n")
    headings = list(
        re.finditer(r"(?m)^(#{1,5})[ \t].*", _mask_matches(text, FENCED_CODE_PATTERN))
    )
    starts = [0, *(h.end() for h in headings)]
    ends = [*(h.start() for h in headings), len(text)]
    titles = [
        (0, None),
        *((len(h[1]), h[0][len(h[1]) :].strip(" \t\n")) for h in headings),
    ]
    return [
        (*title, text[start:end].strip(" \t\n"))
        for title, start, end in zip(titles, starts, ends)
    ]


def _count_terms(text):
    segmented = re.sub("[\u4e00-\u9fff]", r" \g<0> ", text)
    return Counter(regex.findall(r"[\p{L}\p{N}]+", ascii_lower(segmented)))
