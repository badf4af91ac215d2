"""The literacy pipeline: recipes (DataFrame -> DataFrame) and runnable jobs."""
