"""Output writers. None of them overwrite or delete the output of earlier runs."""
