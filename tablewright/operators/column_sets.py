"""Search for minimal determinants. Column sets are represented as integer bitmasks with one bit per column.

The search is driven by counterexamples, following Papenbrock and Naumann, "A Hybrid Approach to Functional
Dependency Discovery" (2016). Rows that are equal on exactly the columns ``A``, their *agree set*, prove that no subset
of ``A`` determines anything outside ``A``. One agree set prunes many candidates at once, so few need validation.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple


class CandidateDependency(NamedTuple):
    """A candidate functional dependency ``lhs -> rhs``, with both sides as column bitmasks."""

    lhs: int
    rhs: int


def members(mask: int) -> Iterator[int]:
    """Iterate over the column indices in a bitmask."""
    return (i for i in range(mask.bit_length()) if mask >> i & 1)


def is_subset(mask: int, other: int) -> bool:
    """Return whether every column in ``mask`` is also in ``other``."""
    return mask & other == mask


def compute_closure(mask: int, dependencies: Sequence[CandidateDependency]) -> int:
    """Return the attribute closure of ``mask`` under ``dependencies``, including its own columns."""
    closure = mask
    for lhs, rhs in dependencies:
        if lhs & closure == lhs:
            closure |= rhs
    return closure if closure == mask else compute_closure(closure, dependencies)


class Candidates:
    """The remaining candidate determinants for each target column set."""

    def __init__(self, by_target: dict[int, set[int]], extensions: dict[int, int]):
        self.by_target = by_target
        self._extensions = extensions
        self.agreements: set[int] = set()

    @classmethod
    def minimal(cls, all_columns: int, targets: Sequence[int]) -> "Candidates":
        """Initialize a search for all minimal non-empty determinants disjoint from each target.

        Use ``all_columns`` as a target to search for candidate keys.
        """
        extensions = {
            target: all_columns if target == all_columns else all_columns & ~target
            for target in targets
        }
        return cls(
            {
                target: {1 << i for i in members(extensions[target])}
                for target in targets
            },
            extensions,
        )

    @classmethod
    def fixed(cls, all_columns: int, column_sets: Iterable[int]) -> "Candidates":
        """Initialize a search for the individual columns that each of ``column_sets`` determines."""
        targets = [1 << i for i in members(all_columns)]
        lhs_masks = set(column_sets)
        return cls(
            {target: set(lhs_masks) for target in targets}, dict.fromkeys(targets, 0)
        )

    def refute(self, agree_sets: Iterable[int]) -> None:
        """Replace the candidates refuted by ``agree_sets`` with their minimal unrefuted extensions."""
        for agree_set in sorted(
            set(agree_sets) - self.agreements, key=int.bit_count, reverse=True
        ):
            self.agreements.add(agree_set)
            for target, candidates in self.by_target.items():
                if is_subset(target, agree_set):
                    continue
                refuted = {
                    candidate
                    for candidate in candidates
                    if is_subset(candidate, agree_set)
                }
                candidates -= refuted
                extended = {
                    lhs | 1 << i
                    for lhs in refuted
                    for i in members(self._extensions[target] & ~agree_set)
                }
                candidates |= {
                    mask
                    for mask in extended
                    if not any(existing & mask == existing for existing in candidates)
                }

    def settle(
        self, find_agree_sets: Callable[[list[CandidateDependency]], Iterable[int]]
    ) -> None:
        """Validate and refine the candidates until all remaining ones hold.

        For each invalid dependency, ``find_agree_sets`` must return an agree set that refutes at least part of it.
        """
        tested: set[CandidateDependency] = set()
        while untested := self._claims() - tested:
            tested |= untested
            self.refute(find_agree_sets(sorted(untested)))

    def _claims(self) -> set[CandidateDependency]:
        """Return the candidate dependencies, excluding any implied by those with a smaller left-hand side."""
        rhs_by_lhs: dict[int, int] = {}
        for target, candidates in self.by_target.items():
            for lhs in candidates:
                rhs_by_lhs[lhs] = rhs_by_lhs.get(lhs, 0) | target
        dependencies: list[CandidateDependency] = []
        for lhs in sorted(sorted(rhs_by_lhs), key=int.bit_count):
            if rhs := rhs_by_lhs[lhs] & ~compute_closure(lhs, dependencies):
                dependencies.append(CandidateDependency(lhs, rhs))
        return set(dependencies)
