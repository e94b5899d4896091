"""Resumable ALS training with checkpoints, which MLlib's ALS does not support."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.recommender.blocks import (
    RatingBlocks,
    figures,
    build_single_fit_group,
    vectors,
)
from tablewright.recommender.model import FactorModel, Settings, to_factor_table
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import small_table

log = logging.getLogger(__name__)

_LOSS_COMPONENTS = ("n_ratings", "error", "penalty")


def train_with_checkpoints(
    blocks: RatingBlocks, settings: Settings, output: OutputFolder, save_every: int = 5
) -> FactorModel:
    """Train up to ``settings.max_iter`` iterations with periodic checkpoints, and save the model.

    Training resumes from a checkpoint in ``output`` if its ratings and other settings match and it
    is not already past ``settings.max_iter``.
    """
    fit_group = build_single_fit_group(settings)
    run_key = f"{blocks.fingerprint} {fit_group}"
    losses = output.notes["losses"] if output.notes.get("run") == run_key else []
    if len(losses) > settings.max_iter:
        losses = []
    if len(losses) == settings.max_iter and output.notes["has_model"]:
        return FactorModel.load(output)

    log.info("Training %s from iteration %d", settings, len(losses))
    while iterations := range(1, settings.max_iter + 1)[len(losses) :][:save_every]:
        with output.edition() as draft:
            state = draft.read("training_state") if losses else blocks.start(fit_group)
            state = blocks.advance(
                state, fit_group, iterations, measured=iterations, publish=True
            )
            metrics = figures(draft.write("training_state", state))
            for (components,) in (
                metrics.get(iteration, [{}]) for iteration in iterations
            ):
                losses = [
                    *losses,
                    {name: components.get(name, 0) for name in _LOSS_COMPONENTS},
                ]
            draft.note(
                run=run_key, losses=losses, iteration=len(losses), has_model=False
            )
    with output.edition() as draft:
        state = draft.read("training_state")
        factor_tables = [
            to_factor_table(vectors(state, side), f"{side}id")
            for side in ("user", "movie")
        ]
        draft.note(has_model=True)
        return FactorModel(settings, *factor_tables).save(draft)


def load_loss_history(output: OutputFolder) -> DataFrame:
    """Return the loss and training RMSE after each saved iteration."""
    rows = [
        (iteration, *components.values())
        for iteration, components in enumerate(output.notes["losses"], 1)
    ]
    schema = "iteration_no int, n_ratings double, error double, penalty double"
    return small_table(output.spark, rows, schema).select(
        "iteration_no",
        F.col("n_ratings").cast("long"),
        (F.col("error") + F.col("penalty")).alias("loss"),
        F.sqrt(F.try_divide("error", "n_ratings")).alias("train_rmse"),
    )
