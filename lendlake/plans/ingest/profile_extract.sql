SELECT nullif(internal_uuid, '') AS internal_uuid, nullif(full_name, '') AS full_name, dob,
       nullif(phone_e164, '') AS phone_e164, nullif(email_norm, '') AS email_norm,
       nullif(emirates_id, '') AS emirates_id, nullif(kyc_status, '') AS kyc_status,
       coalesce(updated_at, created_at) AS effective_ts, DATE '2025-06-30' AS snapshot_date
FROM source_profiles
