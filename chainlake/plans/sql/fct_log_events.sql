SELECT tx_hash, log_index, address, event_signature, data, block_number FROM fct_log_events
