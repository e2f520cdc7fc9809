"""Multi-step jobs: publishing table sets, refreshing views and curating a snapshot."""
