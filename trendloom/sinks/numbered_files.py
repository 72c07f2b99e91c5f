"""Small numbered files, stored so that finding the latest stays fast as the history grows."""

from collections.abc import Iterator
from dataclasses import dataclass

from trendloom.sources.files import SharedPath

_FOLDER_DEPTH = 5


@dataclass(frozen=True)
class NumberedFiles:
    """Files sharded into nested directories by digit pair, limiting each listing to 100 entries."""

    folder: SharedPath

    def _place(self, number: int) -> tuple[SharedPath, str]:
        if not 0 <= number < 100**_FOLDER_DEPTH:
            raise ValueError(
                f"{number} is no number of at most {2 * _FOLDER_DEPTH} digits"
            )
        *folders, name = (
            f"{number // 100**level % 100:02d}"
            for level in reversed(range(_FOLDER_DEPTH))
        )
        return self.folder / "/".join(folders), name

    def has(self, number: int) -> bool:
        """Return whether the file exists."""
        folder, name = self._place(number)
        return (folder / name).exists()

    def add(self, number: int, text: str = "") -> None:
        """Create the file atomically. It must not already exist."""
        folder, name = self._place(number)
        folder.create_file(name, text)

    def read(self, number: int) -> str:
        """Return the file's contents."""
        folder, name = self._place(number)
        return (folder / name).read_text()

    def newest_first(self) -> Iterator[int]:
        """Yield the file numbers in descending order, listing directories lazily."""

        def walk(folder: SharedPath, prefix: str) -> Iterator[int]:
            if len(prefix) == 2 * _FOLDER_DEPTH:
                yield int(prefix)
                return
            for name in filter(str.isdigit, reversed(folder.names())):
                yield from walk(folder / name, prefix + name)

        return walk(self.folder, "")
