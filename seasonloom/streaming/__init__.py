"""Structured Streaming jobs that update stored tables as files arrive.

None of them uses a watermark, because corrections must be applied however late they arrive. Progress is
checkpointed in the store's folder, so a job resumes when it is restarted on the same store.
"""
