"""Expected output schema of each built-in query, in column order."""

EXPECTED_SCHEMAS = {
    "advance_index": "sid bigint, pattern string, eid bigint, prob double, rest_prob double, suffix_prob double",
    "apply_event_reviews": "sid bigint, eid bigint, itemset string, prob double, review_id bigint",
    "assign_event_probabilities": "sid bigint, eid bigint, item string, prob double, defaulted boolean",
    "audit_sequence_files": "file_name string, status string, n_lines bigint, first_line_id bigint",
    "build_sequences": "sid bigint, event_no int, eid bigint, itemset string, prob double",
    "calibrate_probabilities": "prob double, n_events bigint, n_confirmed bigint, calibrated double",
    "classify_sequences": "sid bigint, split string, score double",
    "closed_patterns": "pattern string, support double",
    "cluster_sequences": "sid bigint, segment int, sq_distance double",
    "containment_quantiles": "pattern_id bigint, n_sids bigint, p10 double, p50 double, p90 double",
    "contrast_patterns": "pattern string, failed_support double, sound_support double, growth double",
    "describe_patterns": (
        "pattern string, n_lookups bigint, length int, n_elements int, drop_last string, drop_first string, "
        "extension string"
    ),
    "direct_successions": "from_item string, to_item string, expected_count double, rate double",
    "emerging_patterns": "pattern string, early_support double, late_support double, growth double",
    "estimate_pair_volume": "kind string, n_estimate bigint",
    "expected_pattern_repeats": "pattern_id bigint, total_repeats double, max_repeats double",
    "extend_candidates": "pattern string, drop_last string, drop_first string, extension string",
    "frequent_candidates": "pattern string, support double",
    "frequent_from_index": "pattern_id bigint, from_eid bigint, support double, n_sids bigint",
    "frequent_items": "pattern string, support double",
    "index_support": "sid bigint, pattern_id bigint, n_starts bigint, first_eid bigint, last_eid bigint, prob double",
    "item_counts": "item string, n bigint",
    "item_index": "sid bigint, item string, eid bigint, prob double, suffix_prob double",
    "item_probabilities": "sid bigint, item string, prob double",
    "itemset_extension": "sid bigint, pattern_id bigint, eid bigint, prob double, rest_prob double, suffix_prob double",
    "likeliest_occurrence": "sid bigint, pattern_id bigint, match_prob double, eids string",
    "match_itemsets": "record_id bigint, eid bigint, itemset string, prob double",
    "maximal_patterns": "pattern string, length int, support double",
    "mine_calibrated": "pattern string, length int, support double",
    "mine_categories": "pattern string, support double",
    "mine_certain_events": "pattern string, n_sids bigint",
    "mine_fault_precursors": "precursor string, fault string, support double, confidence double",
    "mine_from_sample": "pattern string, est_support double",
    "mine_gap_limited": "pattern string, support double",
    "mine_large_alphabet_pairs": "pattern string, support double",
    "mine_observations": "pattern string, length int, support double",
    "mine_observations_by_index": "pattern string, length int, support double",
    "mine_with_defaults": "pattern string, length int, support double",
    "mine_order_baskets": "pattern string, support double",
    "mine_per_cohort": "cohort string, pattern string, support double, rate double",
    "mine_probably_frequent": "pattern string, support double, frequentness double",
    "mine_resume_after_stop": "pattern string, length int, support double, run_no int",
    "mine_sequence_records": "pattern string, support double",
    "mine_sessions": "pattern string, support double",
    "mine_top_k": "pattern string, place int, support double",
    "mine_with_occurrence_index": "pattern string, support double, n_sids bigint, n_starts bigint",
    "mine_with_repeats": "pattern string, support double, has_repeat boolean",
    "mining_level_report": "length int, n_candidates bigint, n_frequent bigint, max_support double",
    "pair_candidates": "pattern string, drop_last string, drop_first string, extension string",
    "pattern_completion_time": "pattern_id bigint, support double, mean_wait double",
    "pattern_funnel": "pattern_id bigint, step_no int, support double, step_rate double",
    "prioritize_event_reviews": "sid bigint, eid bigint, prob double, support_swing double, variance_drop double",
    "pattern_overlap": "left_id bigint, right_id bigint, joint_support double, jaccard double",
    "pending_pattern_completions": "sid bigint, pattern_id bigint, prefix_prob double, pending_prob double",
    "predict_next_items": "sid bigint, place int, item string",
    "probability_sweep": "pattern_id bigint, support_own double, support_50 double, support_80 double, n_sids bigint",
    "raise_stored_threshold": "pattern string, support double",
    "refresh_support_after_reviews": "pattern_id bigint, support_before double, support_after double",
    "representative_patterns": "pattern string, pick_no int, gain double",
    "score_mined_patterns": "sid bigint, pattern string, prob double",
    "score_pattern_lookups": "lookup_id bigint, prob double",
    "sequence_extension": (
        "sid bigint, pattern_id bigint, eid bigint, prob double, rest_prob double, suffix_prob double"
    ),
    "sequence_length_profile": (
        "size_class bigint, n_sids bigint, n_events bigint, n_items bigint, n_distinct_items bigint, "
        "widest_event int, expected_events double"
    ),
    "sequence_support": "sid bigint, pattern_id bigint, prob double",
    "sequential_rules": "antecedent string, consequent string, support double, confidence double, lift double",
    "significant_patterns": "pattern string, support double, chance_support double, z_score double, p_value double",
    "split_sessions": (
        "sid bigint, session_no int, first_eid bigint, last_eid bigint, n_events bigint, expected_events double"
    ),
    "support_by_max_gap": "pattern_id bigint, max_gap int, support double",
    "support_uncertainty": (
        "pattern_id bigint, support double, support_low double, support_high double, n_certain bigint, "
        "n_possible bigint"
    ),
    "threshold_sweep": "divisor int, length int, min_support double, n_patterns bigint, total_support double",
    "top_sequences_per_pattern": "pattern_id bigint, place int, sid bigint, prob double",
    "unusual_sequences": "sid bigint, place bigint, surprise double, explained_share double, expected_items double",
    "update_patterns_after_append": "pattern string, old_support double, new_support double, status string",
    "validate_observations": "received_on date, status string, n_rows bigint, n_sids bigint",
    "validate_patterns_on_holdout": "pattern string, mined_support double, holdout_support double, retention double",
    "weekly_pattern_support": "week_start date, pattern_id bigint, support double, rate double",
}
