"""Command-line entry point for the corpus jobs: ``python -m carerota.llm JOB --source FOLDER [options]``."""

from carerota.cli import main
from carerota.llm import queries

JOBS = (
    queries.predict_languages,
    queries.texts_without_repeated_lines,
    queries.near_duplicate_components,
    queries.document_digests,
    queries.nearest_embeddings,
    queries.mix_sources,
    queries.shard_documents,
    queries.document_token_counts,
    queries.token_round_trip,
    queries.store_token_ids,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
