"""Match a page to its site's token classes, resolve their nesting and extract slot content."""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

from chatterlake.llm.html_tokens import (
    ARTICLE,
    CONTAINER,
    END,
    FURNITURE,
    MAIN,
    SECTION,
    START,
    TITLE,
    PageOutline,
)

# Template token roles: opens the article slot, or marks text or an element to exclude.
OPENS_ARTICLE, LEFT_OUT = 1, 2

# Down-weight text in repeated elements, such as comments and teasers, when locating the article.
_REPEATED_WEIGHT = 0.25
# The first block after the title with at least this many code points boosts its container's score.
_LEAD_SIZE, _LEAD_WEIGHT = 60, 4


class Placement(NamedTuple):
    """A class's ordered tokens, and the token of the enclosing class that opens its slot."""

    tokens: list[int]
    slot: int | None


def place_nested_classes(
    tokens: list[int], classes: Mapping[int, int]
) -> dict[int, Placement]:
    """Return the placement of each valid class on a page. ``classes`` maps tokens to class ids.

    A class is valid if it is ordered and nested: its tokens appear in the same order in every
    occurrence, and all occurrences lie in the same slot of one enclosing class. Classes are
    processed outermost first, so if two overlap, the one that starts first is kept.
    """
    positions_by_class = defaultdict(list)
    for pos, token in enumerate(tokens):
        if token in classes:
            positions_by_class[classes[token]].append(pos)
    # Track the start of the innermost slot enclosing each position.
    slot_starts, placements = [-1] * len(tokens), {}
    for class_id, positions in positions_by_class.items():
        class_tokens = [tokens[pos] for pos in positions]
        size = len(set(class_tokens))
        occurrences = [positions[i : i + size] for i in range(0, len(positions), size)]
        slots = {
            tokens[slot_starts[pos]] if slot_starts[pos] >= 0 else None
            for pos in positions
        }
        if (
            class_tokens == class_tokens[:size] * len(occurrences)
            and len(slots) == 1
            and all(
                slot_starts[occurrence[0]] == slot_starts[occurrence[-1]]
                for occurrence in occurrences
            )
        ):
            placements[class_id] = Placement(class_tokens[:size], slots.pop())
            for occurrence in occurrences:
                for start, end in zip(occurrence, occurrence[1:]):
                    slot_starts[start + 1 : end] = [start] * (end - start - 1)
    return placements


class Page:
    """The element tree of a page outline. Elements are identified by their start token position."""

    def __init__(self, outline: PageOutline) -> None:
        self.tokens, self.flags, self.sizes, link_sizes = outline
        self.plain = [
            size - link_size for size, link_size in zip(self.sizes, link_sizes)
        ]
        self.ends, self.parents, stack = {}, [], [0]
        for pos, flags in enumerate(self.flags):
            if flags & END:
                self.ends[stack.pop()] = pos
            self.parents.append(stack[-1])
            if flags & START:
                stack.append(pos)
        self._titles_before = list(
            accumulate((flags & TITLE for flags in self.flags), initial=0)
        )
        self.furniture = self._declared_furniture()

    def roles(
        self, frequent_tokens: Collection[int], template_tokens: Collection[int]
    ) -> dict[int, int]:
        """Return this page's votes for the roles of its tokens.

        ``frequent_tokens`` recur across the site, and ``template_tokens`` belong to valid classes.
        An article that is mostly repeated text is a duplicate and says nothing about the template.
        """
        article = self.likeliest_article(template_tokens)
        if article is None:
            return {}
        unique_sizes = [
            0 if token in frequent_tokens else n
            for token, n in zip(self.tokens, self.plain)
        ]
        unique_cumsum, total_cumsum = (
            list(accumulate(sizes, initial=0)) for sizes in (unique_sizes, self.sizes)
        )

        def unique_text_ratio(element: int) -> float:
            size = total_cumsum[self.ends[element]] - total_cumsum[element]
            return (
                (unique_cumsum[self.ends[element]] - unique_cumsum[element]) / size
                if size
                else 1.0
            )

        roles = {}
        if unique_text_ratio(article) >= 1 / 3:
            for pos, token in enumerate(self.tokens):
                is_other_container = (
                    self.flags[pos] & CONTAINER and not pos <= article < self.ends[pos]
                )
                is_heading = (
                    self.flags[pos] & TITLE and article < pos < self.ends[article]
                )
                if (self.sizes[pos] and not is_heading) or (
                    is_other_container and unique_text_ratio(pos) < 0.5
                ):
                    roles[token] = LEFT_OUT
        return roles | {self.tokens[article]: OPENS_ARTICLE}

    def likeliest_article(self, template_tokens: Collection[int]) -> int | None:
        """Return the non-repeating container with the most weighted non-link text in its slots."""
        n_occurrences = Counter(self.tokens)
        scores = Counter()
        # Map each element to the container its text is attributed to, and the weight applied.
        attributions = {0: (0, 1.0)}
        expects_lead = False
        lead_container = None
        for pos, (token, flags) in enumerate(zip(self.tokens, self.flags)):
            container, weight = attributions[self.parents[pos]]
            if pos in self.furniture:
                attributions[pos] = container, 0.0
            elif flags & CONTAINER and n_occurrences[token] > 1:
                attributions[pos] = container, min(weight, _REPEATED_WEIGHT)
            elif flags & START:
                attributions[pos] = pos if flags & CONTAINER else container, weight
            elif weight and self.plain[pos]:
                # Template text only breaks ties between containers with no other text.
                scores[container] += (
                    weight * self.plain[pos] * (1e-6 if token in template_tokens else 1)
                )
                if (
                    expects_lead
                    and self.plain[pos] >= _LEAD_SIZE
                    and token not in template_tokens
                ):
                    expects_lead, lead_container = False, container
            expects_lead |= (
                bool(flags & TITLE)
                and lead_container is None
                and token not in template_tokens
            )
        for element in scores:
            has_content_markup = self.flags[element] & (ARTICLE | MAIN)
            scores[element] *= (
                _LEAD_WEIGHT if element == lead_container or has_content_markup else 1
            )
        return max(scores, key=scores.get, default=None)

    def article_blocks(self, roles: Mapping[int, int]) -> list[int]:
        """Return the positions of the article's text blocks, using the site template's ``roles``.

        Falls back to :meth:`likeliest_article` unless the template matches exactly one article.
        """
        excluded = {token for token in self.tokens if roles.get(token) == LEFT_OUT}
        article_starts = [
            pos for pos in self.ends if roles.get(self.tokens[pos]) == OPENS_ARTICLE
        ]
        container = (
            article_starts[0]
            if len(article_starts) == 1
            else self.likeliest_article(excluded)
        )
        if container is None:
            return []
        ancestors = [container]
        while ancestors[-1]:
            ancestors.append(self.parents[ancestors[-1]])
        article_elements = (
            element for element in ancestors if self.flags[element] & ARTICLE
        )
        article = next(article_elements, None) or self._whole_section(ancestors)
        blocks = self._blocks(article, excluded, set(ancestors))
        title = self._missing_title(blocks, article, excluded)
        if title is None:
            return blocks
        siblings = self._parts_beside(article, title)
        sibling_blocks = (
            pos for sibling in siblings for pos in self._blocks(sibling, excluded)
        )
        return sorted([title, *blocks, *sibling_blocks])

    def _whole_section(self, ancestors: list[int]) -> int:
        """Return the innermost element in ``ancestors`` that is not an untitled subsection."""
        for element, parent in pairwise(ancestors):
            if (
                self._has_title(element)
                or not self.flags[element] & self.flags[parent] & SECTION
            ):
                return element
        return ancestors[-1]

    def _blocks(
        self, node: int, excluded: Collection[int], protected: Collection[int] = ()
    ) -> list[int]:
        """Return the text positions in a node, skipping boilerplate and excluded tokens.

        Elements in ``protected`` are exempt from both checks.
        """
        blocks, pos = [], node
        while pos <= self.ends.get(node, node):
            if pos not in protected and (
                pos in self.furniture or self.tokens[pos] in excluded
            ):
                pos = self.ends.get(pos, pos)
            elif self.sizes[pos]:
                blocks.append(pos)
            pos += 1
        return blocks

    def _missing_title(
        self, blocks: list[int], article: int, excluded: Collection[int]
    ) -> int | None:
        """If ``blocks`` has no title, look for one in the article's header or just before it."""
        if not blocks or any(self.flags[pos] & TITLE for pos in blocks):
            return None
        for pos in range(blocks[0] - 1, self.parents[article], -1):
            is_site_name = pos < article and self.parents[pos] in self.furniture
            if (
                self.flags[pos] & TITLE
                and self.tokens[pos] not in excluded
                and not is_site_name
            ):
                return pos
        return None

    def _parts_beside(self, article: int, title: int) -> Iterator[int]:
        """Yield lead paragraphs and sibling sections that follow a title outside the article.

        Bylines are too short to qualify as leads. Teasers and comments are filtered out because
        they consist mostly of links or nested containers.
        """
        if title > article or self.flags[article] & ARTICLE:
            return
        parent = self.parents[article]
        for pos in range(title + 1, self.ends[parent]):
            if self.parents[pos] == parent and pos != article:
                prose_size = self._prose_in(pos)
                size = sum(self.sizes[pos : self.ends.get(pos, pos) + 1])
                is_lead = pos < article and prose_size >= _LEAD_SIZE
                is_sibling_section = self.flags[pos] & self.flags[article] & SECTION
                if 2 * prose_size > size and (is_lead or is_sibling_section):
                    yield pos

    def _prose_in(self, node: int) -> int:
        """Count a node's non-link code points, skipping nested containers other than sections."""
        total, pos = self.plain[node], node + 1
        while pos < self.ends.get(node, node):
            total += self.plain[pos]
            skip_subtree = self.flags[pos] & CONTAINER and not self.flags[pos] & SECTION
            pos = (self.ends[pos] if skip_subtree else pos) + 1
        return total

    def _has_title(self, element: int) -> bool:
        return self._titles_before[self.ends[element]] > self._titles_before[element]

    def _declared_furniture(self) -> set[int]:
        """Return the elements marked up as boilerplate, unless they clearly wrap the article."""
        plain_cumsum = list(accumulate(self.plain, initial=0))
        main_cumsum = list(
            accumulate((flags & MAIN for flags in self.flags), initial=0)
        )
        return {
            element
            for element, end in self.ends.items()
            if self.flags[element] & FURNITURE
            and not (
                self.flags[element] & CONTAINER
                and (
                    main_cumsum[end] > main_cumsum[element]
                    or (
                        self._has_title(element)
                        and 2 * (plain_cumsum[end] - plain_cumsum[element])
                        > plain_cumsum[-1]
                    )
                )
            )
        }
