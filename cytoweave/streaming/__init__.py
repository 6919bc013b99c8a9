"""Structured Streaming jobs that incrementally update published outputs as files arrive."""
