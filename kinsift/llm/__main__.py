"""Command-line entry point for the corpus jobs: `python -m kinsift.llm JOB SOURCE OUTPUT [options]`."""

from kinsift.__main__ import main
from kinsift.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.document_quality,
        queries.document_likelihoods,
        queries.document_licenses,
        queries.document_fingerprints,
        queries.document_copy_groups,
        queries.document_mixture,
        queries.document_shards,
        queries.document_token_digests,
        queries.document_token_files,
        queries.embedding_neighbors,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
