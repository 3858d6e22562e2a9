"""Resolve the secret from which all pseudonyms are derived."""

import logging

log = logging.getLogger(__name__)

# This secret is public, so anyone who knows an original id can re-identify data masked with it.
TRIAL_SECRET = "trial-run-only"


def resolve_secret(secret: str | None, output_dir: str | None) -> str:
    """Return the given secret, falling back to `TRIAL_SECRET` only for a trial run with no output directory."""
    if secret:
        return secret
    if output_dir:
        raise ValueError(
            "Writing pseudonymised data to an output folder needs a secret."
        )
    log.warning(
        "No secret was given. This trial run's pseudonyms protect nobody; do not share them."
    )
    return TRIAL_SECRET
