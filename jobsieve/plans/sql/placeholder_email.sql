-- Placeholder address for stored jobs without a contact address.
SELECT id,
       'no-email-' || substr(regexp_replace(coalesce(title, 'undefined') || '_' || coalesce(location, 'undefined'),
                                            '[^A-Za-z0-9]', '_', 'g'), 1, 20) || '@placeholder.com' AS email
FROM stored_jobs
WHERE email IS NULL OR email = ''
