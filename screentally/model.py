"""The data model: six source files, the eight tables derived from them, and the constraints on those tables."""

from __future__ import annotations

from dataclasses import dataclass

NO_GENRE = "(no genres listed)"

# The genre vocabulary. Any other name in a movie's genre list is ignored.
KNOWN_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    "IMAX",
    NO_GENRE,
)

# Inclusive bounds of valid values.
RATING_RANGE = (0.5, 5.0)
RELEVANCE_RANGE = (0.0, 1.0)
RELEASE_YEAR_RANGE = (1888, 2030)

# Natural keys of raw ratings and raw tags.
RATING_KEY = ("user_id", "movie_id", "epoch_s")
TAG_KEY = ("user_id", "movie_id", "tag", "epoch_s")


@dataclass(frozen=True)
class SourceField:
    """A source file field: its CSV header name, and its target column and type."""

    header: str
    column: str
    type: str


@dataclass(frozen=True)
class SourceFile:
    """One CSV file in a dataset dump."""

    file_name: str
    fields: tuple[SourceField, ...]

    @property
    def header(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema of the file's raw table. ``line_no`` is the row's position in the file."""
        return ", ".join(
            [
                "line_no bigint",
                *(f"{field.column} {field.type}" for field in self.fields),
            ]
        )


_USER_ID_FIELD = SourceField("userId", "user_id", "bigint")
_MOVIE_ID_FIELD = SourceField("movieId", "movie_id", "bigint")
_TAG_ID_FIELD = SourceField("tagId", "tag_id", "bigint")
_TAG_FIELD = SourceField("tag", "tag", "string")
_TIMESTAMP_FIELD = SourceField("timestamp", "epoch_s", "bigint")

SOURCE_FILES = {
    "movies": SourceFile(
        "movies.csv",
        (
            _MOVIE_ID_FIELD,
            SourceField("title", "title", "string"),
            SourceField("genres", "genres", "string"),
        ),
    ),
    "ratings": SourceFile(
        "ratings.csv",
        (
            _USER_ID_FIELD,
            _MOVIE_ID_FIELD,
            SourceField("rating", "rating", "double"),
            _TIMESTAMP_FIELD,
        ),
    ),
    "tags": SourceFile(
        "tags.csv", (_USER_ID_FIELD, _MOVIE_ID_FIELD, _TAG_FIELD, _TIMESTAMP_FIELD)
    ),
    "links": SourceFile(
        "links.csv",
        (
            SourceField("movieId", "movie_id", "string"),
            SourceField("imdbId", "imdb_id", "string"),
            SourceField("tmdbId", "tmdb_id", "string"),
        ),
    ),
    "genome_tags": SourceFile("genome-tags.csv", (_TAG_ID_FIELD, _TAG_FIELD)),
    "genome_scores": SourceFile(
        "genome-scores.csv",
        (
            _MOVIE_ID_FIELD,
            _TAG_ID_FIELD,
            SourceField("relevance", "relevance", "double"),
        ),
    ),
}


@dataclass(frozen=True)
class ColumnSpec:
    """A data column of a stored table and its constraints. For a foreign key, ``parent`` is the referenced table."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    bounds: tuple[float, float] | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a stored table.

    ``checksum_column`` is summed to compare two copies of the table. A ``traced`` table keeps each row's
    source ``line_no`` for lineage.
    """

    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]
    checksum_column: str
    unique_name: str | None = None
    traced: bool = True

    @property
    def numbered(self) -> bool:
        """Whether the table uses a surrogate key: a row number assigned at load time."""
        return self.key == ("row_id",)

    @property
    def data_columns(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def references(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.parent]

    @property
    def stored_columns(self) -> list[ColumnSpec]:
        row_id = [ColumnSpec("row_id", "bigint")] if self.numbered else []
        line_no = [ColumnSpec("line_no", "bigint")] if self.traced else []
        return [*row_id, *self.columns, *line_no]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column.name} {column.type}" for column in self.stored_columns
        )


_MOVIE_FOREIGN_KEY = ColumnSpec("movie_id", "bigint", parent="movies")

# In dependency order: every table comes after the tables it references.
TABLES = {
    "movies": TableSpec(
        (
            ColumnSpec("movie_id", "bigint"),
            ColumnSpec("title", "string", max_length=500),
            ColumnSpec("release_year", "int", required=False),
        ),
        key=("movie_id",),
        checksum_column="title",
    ),
    "genres": TableSpec(
        (
            ColumnSpec("genre_id", "int"),
            ColumnSpec("genre_name", "string", max_length=100),
        ),
        key=("genre_id",),
        checksum_column="genre_name",
        unique_name="genre_name",
        traced=False,
    ),
    "movie_genres": TableSpec(
        (_MOVIE_FOREIGN_KEY, ColumnSpec("genre_id", "int", parent="genres")),
        key=("movie_id", "genre_id"),
        checksum_column="genre_id",
        traced=False,
    ),
    "links": TableSpec(
        (
            _MOVIE_FOREIGN_KEY,
            ColumnSpec("imdb_id", "string", required=False, max_length=20),
            ColumnSpec("tmdb_id", "string", required=False, max_length=20),
        ),
        key=("movie_id",),
        checksum_column="imdb_id",
    ),
    "genome_tags": TableSpec(
        (ColumnSpec("tag_id", "bigint"), ColumnSpec("tag", "string", max_length=500)),
        key=("tag_id",),
        checksum_column="tag",
    ),
    "genome_scores": TableSpec(
        (
            _MOVIE_FOREIGN_KEY,
            ColumnSpec("tag_id", "bigint", parent="genome_tags"),
            ColumnSpec("relevance", "decimal(10,8)", bounds=RELEVANCE_RANGE),
        ),
        key=("movie_id", "tag_id"),
        checksum_column="relevance",
    ),
    "ratings": TableSpec(
        (
            ColumnSpec("user_id", "bigint"),
            _MOVIE_FOREIGN_KEY,
            ColumnSpec("rating", "decimal(3,1)", bounds=RATING_RANGE),
            ColumnSpec("rating_date", "timestamp_ntz"),
        ),
        key=("row_id",),
        checksum_column="rating",
    ),
    "tags": TableSpec(
        (
            ColumnSpec("user_id", "bigint"),
            _MOVIE_FOREIGN_KEY,
            ColumnSpec("tag", "string", max_length=500),
            ColumnSpec("tag_date", "timestamp_ntz"),
        ),
        key=("row_id",),
        checksum_column="tag",
    ),
}

PARENT_TABLES = tuple(name for name, spec in TABLES.items() if not spec.references)
CHILD_TABLES = tuple(name for name, spec in TABLES.items() if spec.references)
# These tables have no duplicate rows after cleaning.
TABLES_UNIQUE_AFTER_CLEANING = (
    "movies",
    "genres",
    "movie_genres",
    "genome_tags",
    "ratings",
)
