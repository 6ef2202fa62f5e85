"""Schemas of the input tables."""

RENTAL_CODES = (
    "season",
    "year_code",
    "month_code",
    "hour_code",
    "holiday",
    "weekday_code",
    "working_day",
    "weather",
)
RENTAL_MEASURES = ("temperature", "felt_temperature", "humidity", "wind")

SCHEMAS = {
    "viewers": "user_id bigint, age int, gender string, occupation string, zip string",
    "movies": "movie_id bigint, title string, release_date string, genre_flags array<int>",
    "genres": "genre string, genre_idx bigint",
    "ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "page_records": "page_id bigint, category string, features array<string>, label string",
    "sparse_examples": "example_id bigint, line string",
    "hourly_rentals": ", ".join(
        [
            "record_id bigint",
            *(f"{code} int" for code in RENTAL_CODES),
            *(f"{measure} double" for measure in RENTAL_MEASURES),
            "cnt int",
        ]
    ),
    "face_files": "path string, content binary",
    "posts": "path string, text string",
    "feed_lines": "feed string, file_name string, line string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "viewer_factors": "id bigint, n_ratings bigint, vector array<double>",
    "movie_factors": "id bigint, n_ratings bigint, vector array<double>",
    "word_vectors": "term string, n_occurrences bigint, vector array<double>",
    "centres": "cluster int, centre array<double>",
}
